WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
present AS (
    SELECT DISTINCT geography, sector, subsector, metric FROM building_cells WHERE value IS NOT NULL
),
expected AS (
    SELECT t.id AS geography, b.sector, b.id AS subsector, m.id AS metric
    FROM tracts t
    JOIN records b ON b.dimension = 'building_type' AND b.sector IS NOT NULL
    JOIN records m ON m.dimension = 'building_metric'
),
declared AS (
    SELECT * FROM expected e WHERE EXISTS (
        SELECT 1 FROM declared_gaps d WHERE
            (d.geography IS NULL OR d.geography = e.geography)
            AND (d.sector IS NULL OR d.sector = e.sector)
            AND (d.subsector IS NULL OR d.subsector = e.subsector)
            AND (d.metric IS NULL OR d.metric = e.metric))
)
SELECT *, 'unexpected' AS problem FROM (SELECT * FROM present EXCEPT SELECT * FROM expected)
UNION ALL
SELECT *, 'declared_but_present' FROM (SELECT * FROM present INTERSECT SELECT * FROM declared)
UNION ALL
SELECT *, 'missing'
FROM (SELECT * FROM expected EXCEPT SELECT * FROM present EXCEPT SELECT * FROM declared)
