WITH week_grid AS (
    SELECT TIMESTAMPTZ '2012-10-29 06:00:00+00' + to_hours(n) AS ts FROM range(168) r(n)
),
stored_rows AS (
    SELECT 'buildings' AS dataset, id, ts FROM load_series
    UNION ALL SELECT 'solar', id, ts FROM solar_profiles
),
grids AS (
    SELECT 'buildings' AS dataset, ts FROM week_grid
    UNION ALL
    SELECT 'solar', TIMESTAMPTZ '2012-01-01 00:00:00+00' + to_hours(n) FROM range(8784) r(n)
),
series AS (
    SELECT dataset, id, count(*) AS all_rows FROM stored_rows GROUP BY ALL
),
slots AS (
    SELECT dataset, id, all_rows, ts, coalesce(n, 0) AS n,
        count(n) OVER (PARTITION BY dataset, id ORDER BY ts) AS gap
    FROM series JOIN grids USING (dataset)
    LEFT JOIN (SELECT *, count(*) AS n FROM stored_rows GROUP BY ALL) USING (dataset, id, ts)
),
measured AS (
    SELECT *, count(*) FILTER (n = 0) OVER (PARTITION BY dataset, id, gap) AS gap_length FROM slots
)
SELECT dataset, id, count(*) FILTER (n = 0) AS missing_hours,
    count(*) FILTER (n > 1) AS repeated_hours, (max(all_rows) - sum(n))::BIGINT AS off_grid_rows,
    min(ts) FILTER (n = 0) AS first_missing, max(gap_length) AS longest_gap
FROM measured GROUP BY dataset, id
HAVING missing_hours + repeated_hours + off_grid_rows > 0
