WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
),
base AS (
    SELECT g.to_id AS geography, s.to_id AS subsector, m.to_id AS metric, c.to_id AS scenario, ts,
        sum(value * g.weight * s.weight * m.weight * c.weight) AS value
    FROM home_loads h
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = h.geography
    JOIN edges s ON s.mapping = 'home_type_to_subsector' AND s.from_id = h.subsector
    JOIN edges m ON m.mapping = 'home_metric_to_end_use' AND m.from_id = h.metric
    JOIN edges c ON c.mapping = 'home_scenario_to_scenario' AND c.from_id = h.scenario
    GROUP BY ALL
),
reached AS (
    SELECT DISTINCT g.from_id AS geography, s.from_id AS subsector, m.from_id AS metric,
        (o.geography, o.subsector, o.metric) AS cell, o.value
    FROM outlook_cells o
    JOIN edges d ON d.mapping = 'state_to_division' AND d.to_id = o.geography
    JOIN edges g ON g.mapping = 'county_to_state' AND g.to_id = d.from_id
    JOIN edges s ON s.mapping = 'subsector_to_outlook_type' AND s.to_id = o.subsector
    JOIN edges m ON m.mapping = 'end_use_to_outlook_metric' AND m.to_id = o.metric
    WHERE dataset = 'growth_rate' AND time_year IS NULL
),
rates AS (
    SELECT geography, subsector, metric, avg(value) AS rate FROM reached GROUP BY ALL
)
SELECT geography, subsector, metric, scenario, year::VARCHAR AS model_year, ts,
    value * pow(1 + coalesce(rate, 0), year - 2018) AS value
FROM (SELECT *, unnest([2020, 2040]) AS year FROM base)
LEFT JOIN rates USING (geography, subsector, metric)
