WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
)
SELECT k.state, s.region, m.fuel_id, ts, sum(value) AS value
FROM building_cells c
LEFT JOIN tracts t ON t.id = c.geography
LEFT JOIN records k ON k.dimension = 'county' AND k.id = t.county
LEFT JOIN records s ON s.dimension = 'state' AND s.id = k.state
LEFT JOIN records m ON m.dimension = 'building_metric' AND m.id = c.metric
GROUP BY ALL
