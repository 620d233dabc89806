WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
)
SELECT geography, s.to_id AS subsector, m.to_id AS metric, time_year,
    sum(value * s.weight * m.weight) AS trillion_btu,
    sum(value * s.weight * m.weight) * 1e12 / 3412.14163 / 1000 AS mwh
FROM outlook_cells c
JOIN edges s ON s.mapping = 'outlook_type_to_outlook_group' AND s.from_id = c.subsector
JOIN edges m ON m.mapping = 'outlook_metric_to_outlook_use' AND m.from_id = c.metric
WHERE dataset = 'annual_use' AND time_year IS NOT NULL
GROUP BY ALL
