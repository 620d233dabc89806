WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
),
models AS (
    SELECT g.to_id AS state, o.to_id AS subsector, u.to_id AS metric,
        sum(value * g.weight * s.weight * o.weight * m.weight * u.weight)
            * 8760 / 168 * 3.41214163e-6 AS modelled
    FROM building_cells c
    JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
    JOIN edges g ON g.mapping = 'county_to_state' AND g.from_id = t.county
    JOIN edges s ON s.mapping = 'building_type_to_subsector' AND s.from_id = c.subsector
    JOIN edges o ON o.mapping = 'subsector_to_outlook_type' AND o.from_id = s.to_id
    JOIN edges m ON m.mapping = 'building_metric_to_end_use' AND m.from_id = c.metric
    JOIN edges u ON u.mapping = 'end_use_to_outlook_metric' AND u.from_id = m.to_id
    WHERE value IS NOT NULL
    GROUP BY ALL
),
benchmarks AS (
    SELECT geography AS state, subsector, metric, value AS benchmark FROM outlook_cells
    WHERE dataset = 'annual_use' AND time_year = 2018 AND value IS NOT NULL
)
SELECT state, subsector, metric, modelled, benchmark, modelled / nullif(benchmark, 0) AS ratio
FROM models FULL JOIN benchmarks USING (state, subsector, metric)
