WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
)
SELECT h.geography, 'res' AS sector, h.subsector, m.to_id AS metric,
    '2018' AS model_year, '2012' AS weather_year, h.scenario,
    TIMESTAMPTZ '2012-10-29 05:00:00+00' + to_microseconds((
        (epoch_us(h.ts) - epoch_us(TIMESTAMPTZ '2012-10-29 05:00:00+00'))
        % 604_800_000_000 + 604_800_000_000) % 604_800_000_000) AS ts,
    sum(value * m.weight * if(a.unit = 'MWh', 1000, 1) / if(b.unit = 'MWh', 1000, 1)) AS value
FROM home_loads h
JOIN edges m ON m.mapping = 'home_metric_to_end_use' AND m.from_id = h.metric
JOIN records a ON a.dimension = 'home_metric' AND a.id = h.metric AND a.unit IN ('kWh', 'MWh')
JOIN records b ON b.dimension = 'end_use' AND b.id = m.to_id AND b.unit IN ('kWh', 'MWh')
GROUP BY ALL
