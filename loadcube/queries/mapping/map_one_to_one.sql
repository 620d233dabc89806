WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
)
SELECT h.* REPLACE (e.to_id AS scenario, value * e.weight AS value)
FROM home_loads h
JOIN edges e ON e.mapping = 'home_scenario_to_scenario' AND e.from_id = h.scenario
