WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
mapped AS (
    SELECT l.id, s.to_id AS state, y.to_id AS model_year, scaling_factor,
        s.weight * p.weight * y.weight AS weight
    FROM solar_lookup l
    JOIN tracts t ON t.id = l.geography
    JOIN edges s ON s.mapping = 'county_to_state' AND s.from_id = t.county
    JOIN edges p ON p.mapping = 'panel_to_subsector' AND p.from_id = l.subsector
    JOIN edges y ON y.mapping = 'solar_year_to_model_year' AND y.from_id = l.model_year
),
profiles AS (
    SELECT id, electricity_pv, origin + to_microseconds(
        ((epoch_us(ts) - epoch_us(origin)) % span + span) % span) AS instant
    FROM solar_profiles,
        (SELECT TIMESTAMPTZ '2012-01-01 05:00:00+00' AS origin, 8784 * 3600000000 AS span)
),
capacities AS (
    SELECT state, m.to_id AS metric, model_year,
        sum(scaling_factor * mapped.weight * m.weight) AS value
    FROM mapped, edges m
    WHERE m.mapping = 'solar_metric_to_capacity_base' AND m.from_id = 'installed'
    GROUP BY ALL
)
SELECT 'solar_profiles' AS dataset_id, state, 'pv_profile' AS metric, model_year, instant AS ts,
    sum(electricity_pv * weight) AS value
FROM profiles JOIN mapped USING (id) GROUP BY ALL
UNION ALL
SELECT 'solar_capacities', state, metric, model_year,
    TIMESTAMPTZ '2012-01-01 05:00:00+00' + to_hours(n), value
FROM capacities, range(8784) hours(n)
