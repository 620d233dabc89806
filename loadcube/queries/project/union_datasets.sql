WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
mapped AS (
    SELECT 'buildings' AS dataset_id, t.county AS geography, c.sector, m.to_id AS metric,
        'baseline' AS scenario, c.ts - INTERVAL 1 HOUR AS start, value * 1000 * m.weight AS value
    FROM building_cells c
    JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
    JOIN edges m ON m.mapping = 'building_metric_to_end_use' AND m.from_id = c.metric
    UNION ALL
    SELECT 'homes', g.to_id, 'res', m.to_id, c.to_id, h.ts, value * g.weight * m.weight * c.weight
    FROM home_loads h
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = h.geography
    JOIN edges m ON m.mapping = 'home_metric_to_end_use' AND m.from_id = h.metric
    JOIN edges c ON c.mapping = 'home_scenario_to_scenario' AND c.from_id = h.scenario
)
SELECT dataset_id, geography, sector, metric, scenario,
    TIMESTAMPTZ '2012-10-29 05:00:00+00' + to_microseconds((
        (epoch_us(start) - epoch_us(TIMESTAMPTZ '2012-10-29 05:00:00+00'))
        % 604_800_000_000 + 604_800_000_000) % 604_800_000_000) AS ts,
    sum(value) AS value
FROM mapped GROUP BY ALL
