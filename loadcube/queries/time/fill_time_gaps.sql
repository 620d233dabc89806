WITH series_cells AS (
    SELECT * FROM load_series
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
week_grid AS (
    SELECT TIMESTAMPTZ '2012-10-29 06:00:00+00' + to_hours(n) AS ts FROM range(168) r(n)
),
observed AS (
    SELECT id, metric, ts, avg(value) AS value FROM series_cells GROUP BY ALL
),
slots AS (
    SELECT id, metric, ts, value, if(value IS NULL, NULL, epoch(ts)) AS seen_at
    FROM (SELECT DISTINCT id, metric FROM observed) JOIN week_grid ON true
    LEFT JOIN observed USING (id, metric, ts)
),
bracketed AS (
    SELECT *,
        last_value(value IGNORE NULLS) OVER past AS value_before,
        last_value(seen_at IGNORE NULLS) OVER past AS seen_before,
        last_value(value IGNORE NULLS) OVER future AS value_after,
        last_value(seen_at IGNORE NULLS) OVER future AS seen_after
    FROM slots
    WINDOW past AS (PARTITION BY id, metric ORDER BY ts),
        future AS (PARTITION BY id, metric ORDER BY ts DESC)
)
SELECT id, metric, ts,
    coalesce(
        b.value,
        value_before + (value_after - value_before)
            * (epoch(ts) - seen_before) / nullif(seen_after - seen_before, 0),
        value_before,
        value_after) AS value,
    CASE
        WHEN b.value IS NOT NULL THEN 'observed'
        WHEN seen_before IS NOT NULL AND seen_after IS NOT NULL THEN 'interpolated'
        WHEN seen_before IS NOT NULL OR seen_after IS NOT NULL THEN 'extended'
        ELSE 'empty'
    END AS origin
FROM bracketed b
