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
full_set AS (
    SELECT t.id AS geography, s.id AS sector, b.id AS subsector, m.id AS metric
    FROM tracts t
    JOIN records s ON s.dimension = 'building_sector'
    JOIN records b ON b.dimension = 'building_type'
    JOIN records m ON m.dimension = 'building_metric'
),
flagged AS (
    SELECT *, true AS found FROM (SELECT * FROM full_set INTERSECT SELECT * FROM present)
    UNION ALL SELECT *, false FROM (SELECT * FROM full_set EXCEPT SELECT * FROM present)
),
vacant AS (
    SELECT geography, sector, subsector, metric,
        list_count([geography, sector, subsector, metric])::INT AS fixed_columns,
        count(*) AS covered
    FROM flagged GROUP BY CUBE (geography, sector, subsector, metric)
    HAVING NOT bool_or(found) AND fixed_columns > 0
)
SELECT * FROM vacant p
WHERE NOT EXISTS (
    SELECT 1 FROM vacant d WHERE
        (d.geography IS NULL OR d.geography = p.geography)
        AND (d.sector IS NULL OR d.sector = p.sector)
        AND (d.subsector IS NULL OR d.subsector = p.subsector)
        AND (d.metric IS NULL OR d.metric = p.metric)
        AND d.fixed_columns < p.fixed_columns)
