WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
),
mapped AS (
    SELECT s.to_id AS state, coalesce(r.name, s.to_id) AS state_name, c.to_id AS scenario, h.metric,
        TIMESTAMPTZ '2012-10-29 05:00:00+00' + to_microseconds((
            (epoch_us(h.ts) - epoch_us(TIMESTAMPTZ '2012-10-29 05:00:00+00'))
            % 604_800_000_000 + 604_800_000_000) % 604_800_000_000) AS ts,
        value * g.weight * s.weight * c.weight AS value
    FROM home_loads h
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = h.geography
    JOIN edges s ON s.mapping = 'county_to_state' AND s.from_id = g.to_id
    JOIN edges c ON c.mapping = 'home_scenario_to_scenario' AND c.from_id = h.scenario
    LEFT JOIN records r ON r.dimension = 'state' AND r.id = s.to_id
)
SELECT row_number() OVER (ORDER BY state_name, state, scenario, ts) AS position,
    state, state_name, scenario, ts, ts AT TIME ZONE 'America/Denver' AS local_time,
    sum(value) FILTER (metric = 'el_plug') AS el_plug,
    sum(value) FILTER (metric = 'el_cool') AS el_cool,
    sum(value) FILTER (metric = 'el_heat') AS el_heat,
    sum(value) FILTER (metric = 'gas_heat') AS gas_heat
FROM mapped
WHERE state IN ('CY', 'DU', 'KE')
GROUP BY state, state_name, scenario, ts
