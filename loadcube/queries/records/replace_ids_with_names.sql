WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
daily AS (
    SELECT geography, subsector, metric,
        ((ts - INTERVAL 1 HOUR) AT TIME ZONE 'Etc/GMT+5')::DATE AS day, sum(value) AS value
    FROM building_cells GROUP BY ALL
)
SELECT coalesce(t.name, d.geography) AS geography, coalesce(b.name, d.subsector) AS subsector,
    coalesce(m.name, d.metric) AS metric, day, value
FROM daily d
LEFT JOIN tracts t ON t.id = d.geography
LEFT JOIN records b ON b.dimension = 'building_type' AND b.id = d.subsector
LEFT JOIN records m ON m.dimension = 'building_metric' AND m.id = d.metric
