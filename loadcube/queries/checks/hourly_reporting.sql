WITH week_grid AS (
    SELECT TIMESTAMPTZ '2012-10-29 06:00:00+00' + to_hours(n) AS ts FROM range(168) r(n)
)
SELECT ts, count(id) AS row_count,
    3 * count(id) - count(bld_cooling) - count(bld_fans) - count(bld_heating) AS null_cells
FROM week_grid LEFT JOIN load_series USING (ts) GROUP BY ALL
