WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
expected AS (
    SELECT t.id AS geography, b.sector, b.id AS subsector, m.id AS metric
    FROM tracts t
    JOIN records b ON b.dimension = 'building_type' AND b.sector IS NOT NULL
    JOIN records m ON m.dimension = 'building_metric'
),
counted AS (
    SELECT *, (
        SELECT count(*) FROM (SELECT DISTINCT * FROM declared_gaps) d WHERE
            (d.geography IS NULL OR d.geography = e.geography)
            AND (d.sector IS NULL OR d.sector = e.sector)
            AND (d.subsector IS NULL OR d.subsector = e.subsector)
            AND (d.metric IS NULL OR d.metric = e.metric)) AS declarations
    FROM expected e
)
SELECT *, declarations = 0 AS required FROM counted
