WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
declared AS (
    SELECT 'homes' AS dataset,
        unnest(['home_sector', 'home_year', 'weather_year', 'home_scenario']) AS dimension
    UNION ALL SELECT 'buildings',
        unnest(['building_year', 'building_scenario', 'weather_year', 'building_sector'])
    UNION ALL SELECT 'solar', unnest(['weather_year', 'solar_scenario', 'solar_year'])
),
used AS (
    SELECT 'home_scenario' AS dimension, scenario AS id FROM home_loads
    UNION ALL SELECT 'building_sector', sector FROM load_lookup
    UNION ALL SELECT 'solar_year', model_year FROM solar_lookup
),
strangers AS (
    SELECT * FROM used ANTI JOIN records USING (dimension, id)
),
counted AS (
    SELECT dataset, dimension,
        (SELECT count(*) FROM records r WHERE r.dimension = d.dimension) AS record_count,
        (SELECT count(DISTINCT id) FROM used u WHERE u.dimension = d.dimension) AS stored_ids,
        (SELECT count(*) FROM strangers s WHERE s.dimension = d.dimension) AS foreign_rows
    FROM declared d
)
SELECT * FROM counted WHERE record_count <> 1 OR foreign_rows > 0
