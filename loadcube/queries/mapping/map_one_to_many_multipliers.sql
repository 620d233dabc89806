WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
years AS (
    SELECT to_id AS model_year, sum(weight) AS weight FROM edges
    WHERE mapping = 'building_year_to_model_year' AND from_id = '2012' GROUP BY ALL
)
SELECT id, model_year, ts, bld_cooling * weight AS bld_cooling, bld_fans * weight AS bld_fans,
    bld_heating * weight AS bld_heating
FROM load_series JOIN years ON true
