WITH RECURSIVE edges AS (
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
benchmarks AS (
    SELECT geography AS state, subsector, sum(value) AS benchmark FROM outlook_cells
    WHERE dataset = 'annual_use' AND time_year = 2018 AND metric <> 'gas_warm' GROUP BY ALL
),
models AS (
    SELECT c.geography, g.to_id AS state, o.to_id AS subsector,
        sum(value * g.weight * s.weight * o.weight) AS mwh
    FROM building_cells c
    JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
    JOIN edges g ON g.mapping = 'county_to_state' AND g.from_id = t.county
    JOIN edges s ON s.mapping = 'building_type_to_subsector' AND s.from_id = c.subsector
    JOIN edges o ON o.mapping = 'subsector_to_outlook_type' AND o.from_id = s.to_id
    WHERE metric IN ('bld_cooling', 'bld_fans')
    GROUP BY ALL
),
kept AS (
    SELECT *, benchmark / count(*) OVER (PARTITION BY state, subsector) AS piece
    FROM models JOIN benchmarks USING (state, subsector)
    WHERE mwh > 0 AND benchmark > 0
),
fitted AS (
    SELECT geography, state, subsector, mwh,
        piece * sum(mwh) OVER () / sum(piece) OVER () AS target,
        mwh AS level, 0 AS step
    FROM kept
    UNION ALL
    SELECT geography, state, subsector, mwh, target,
        level * sum(target) OVER margin / sum(level) OVER margin, step + 1
    FROM fitted WHERE step < 40
    WINDOW margin AS (PARTITION BY if(step % 2 = 0, state, subsector))
)
SELECT geography, state, subsector, mwh, level AS calibrated_mwh FROM fitted WHERE step = 40
