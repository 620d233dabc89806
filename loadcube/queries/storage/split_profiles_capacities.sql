WITH kept AS (
    SELECT * FROM solar_lookup
    WHERE geography IN (SELECT id FROM tracts WHERE county = '03902')
        AND model_year IN (
            SELECT from_id FROM mapping_edges
            WHERE mapping = 'solar_year_to_model_year' AND to_id = '2030')
)
SELECT 'lookup' AS kind, id, geography, model_year, sector, subsector FROM kept
UNION ALL BY NAME
SELECT 'profile' AS kind, id, ts, NULL::INT AS time_year, electricity_pv AS value
FROM solar_profiles WHERE id IN (SELECT id FROM kept)
UNION ALL BY NAME
SELECT 'capacity' AS kind, geography, model_year, sector, subsector,
    if(regexp_full_match(model_year, '[0-9]{4}'), TRY_CAST(model_year AS INT), NULL) AS time_year,
    scaling_factor AS value
FROM kept
