WITH series AS (
    SELECT 'buildings' AS dataset, id FROM load_series
    UNION ALL SELECT 'solar', id FROM solar_profiles
),
lookups AS (
    SELECT 'buildings' AS dataset, id, geography, sector, subsector, NULL AS model_year
    FROM load_lookup
    UNION ALL SELECT 'solar', id, geography, sector, subsector, model_year FROM solar_lookup
)
SELECT dataset, 'null_id' AS problem, NULL::BIGINT AS id, geography, sector, subsector, model_year,
    count(*) AS row_count
FROM lookups l WHERE l.id IS NULL GROUP BY ALL
UNION ALL BY NAME
SELECT dataset, 'repeated_tuple' AS problem, geography, sector, subsector, model_year,
    count(*) AS row_count
FROM lookups GROUP BY ALL HAVING count(*) > 1
UNION ALL BY NAME
SELECT dataset, 'series_without_lookup' AS problem, id, count(*) AS row_count
FROM series ANTI JOIN lookups USING (dataset, id) GROUP BY ALL
UNION ALL BY NAME
SELECT dataset, 'lookup_without_series' AS problem, id, count(*) AS row_count
FROM lookups ANTI JOIN series USING (dataset, id) WHERE id IS NOT NULL GROUP BY ALL
