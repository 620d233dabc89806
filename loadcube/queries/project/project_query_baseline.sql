WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
)
SELECT t.county AS geography, c.sector, s.to_id AS subsector, m.to_id AS metric,
    y.to_id AS model_year, '2012' AS weather_year, 'baseline' AS scenario,
    c.ts - INTERVAL 1 HOUR AS ts,
    sum(value * s.weight * m.weight * y.weight
        * if(a.unit = 'MWh', 1000, 1) / if(b.unit = 'MWh', 1000, 1)) AS value
FROM building_cells c
JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
JOIN edges s ON s.mapping = 'building_type_to_subsector' AND s.from_id = c.subsector
JOIN edges m ON m.mapping = 'building_metric_to_end_use' AND m.from_id = c.metric
JOIN edges y ON y.mapping = 'building_year_to_model_year' AND y.from_id = '2012'
JOIN records a ON a.dimension = 'building_metric' AND a.id = c.metric AND a.unit IN ('kWh', 'MWh')
JOIN records b ON b.dimension = 'end_use' AND b.id = m.to_id AND b.unit IN ('kWh', 'MWh')
GROUP BY ALL
