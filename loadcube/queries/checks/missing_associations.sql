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
)
SELECT * FROM full_set EXCEPT SELECT * FROM present
