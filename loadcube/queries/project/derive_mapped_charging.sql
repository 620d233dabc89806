WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
clocks AS (
    SELECT DISTINCT id, time_zone FROM dimension_records
    WHERE dimension = 'county' AND time_zone IN (SELECT name FROM pg_timezone_names())
),
charging_cells AS (
    SELECT * FROM charging_weeks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (ev_home, ev_work, ev_fast))
),
calendar AS (
    SELECT time_zone, ts, month(ts AT TIME ZONE time_zone) AS month,
        (24 * (isodow(ts AT TIME ZONE time_zone) - 1) + hour(ts AT TIME ZONE time_zone) + 1)
            % 168 AS slot
    FROM (
        SELECT time_zone,
            TIMESTAMPTZ '2012-01-01 05:00:00+00' + to_hours(unnest(range(8784))) AS ts
        FROM (SELECT DISTINCT time_zone FROM clocks))
)
SELECT c.geography, s.to_id AS subsector, m.to_id AS metric, model_year, k.ts,
    sum(value * s.weight * m.weight) AS value
FROM charging_cells c
JOIN edges s ON s.mapping = 'ev_bin_to_subsector' AND s.from_id = c.subsector
JOIN edges m ON m.mapping = 'ev_metric_to_end_use' AND m.from_id = c.metric
JOIN clocks z ON z.id = c.geography
JOIN calendar k
    ON k.time_zone = z.time_zone AND k.month = c.month AND k.slot = 24 * day_of_week + hour
WHERE day_of_week BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23
GROUP BY ALL
