WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
week_grid AS (
    SELECT TIMESTAMPTZ '2012-10-29 06:00:00+00' + to_hours(n) AS ts FROM range(168) r(n)
),
counts AS (
    SELECT 'null_id' AS check_name, count(*) AS violations FROM load_lookup WHERE id IS NULL
    UNION ALL
    SELECT 'id_without_series', count(DISTINCT id) FROM load_lookup ANTI JOIN load_series USING (id)
    UNION ALL
    SELECT 'series_without_lookup', count(DISTINCT id)
    FROM load_series ANTI JOIN load_lookup USING (id)
    UNION ALL
    SELECT 'unknown_record', count(*) FROM load_lookup
    WHERE (geography IN (SELECT id FROM tracts)
        AND sector IN (SELECT id FROM records WHERE dimension = 'building_sector')
        AND subsector IN (SELECT id FROM records WHERE dimension = 'building_type')) IS NOT TRUE
    UNION ALL
    SELECT 'repeated_tuple', count(*)
    FROM (SELECT 1 FROM load_lookup GROUP BY geography, sector, subsector HAVING count(*) > 1)
    UNION ALL
    SELECT 'unexpected_pair', count(*) FROM load_lookup l
    JOIN records b ON b.dimension = 'building_type' AND b.id = l.subsector AND b.sector <> l.sector
    UNION ALL
    SELECT 'undeclared_gap', count(*)
    FROM (
        SELECT t.id AS geography, b.sector, b.id AS subsector
        FROM tracts t JOIN records b ON b.dimension = 'building_type' AND b.sector IS NOT NULL
        EXCEPT SELECT geography, sector, subsector FROM load_lookup) e
    WHERE NOT EXISTS (
        SELECT 1 FROM declared_gaps d WHERE
            (d.geography IS NULL OR d.geography = e.geography)
            AND (d.sector IS NULL OR d.sector = e.sector)
            AND (d.subsector IS NULL OR d.subsector = e.subsector))
    UNION ALL
    SELECT 'bad_time', count(*)
    FROM (
        SELECT id FROM load_series s LEFT JOIN week_grid g ON g.ts = s.ts
        GROUP BY id HAVING count(*) <> 168 OR count(DISTINCT g.ts) <> 168)
)
SELECT check_name, violations, violations = 0 AS passed FROM counts
