WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
)
SELECT g.to_id AS geography, s.to_id AS subsector, m.to_id AS metric, c.to_id AS scenario, ts,
    b.unit,
    sum(value * g.weight * s.weight * m.weight * c.weight
        * if(a.unit = 'MWh', 1000, 1) / if(b.unit = 'MWh', 1000, 1)) AS value,
    count(*) AS source_rows
FROM home_loads h
JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = h.geography
JOIN edges s ON s.mapping = 'home_type_to_subsector' AND s.from_id = h.subsector
JOIN edges m ON m.mapping = 'home_metric_to_end_use' AND m.from_id = h.metric
JOIN edges c ON c.mapping = 'home_scenario_to_scenario' AND c.from_id = h.scenario
JOIN records a ON a.dimension = 'home_metric' AND a.id = h.metric AND a.unit IN ('kWh', 'MWh')
JOIN records b ON b.dimension = 'end_use' AND b.id = m.to_id AND b.unit IN ('kWh', 'MWh')
GROUP BY ALL
