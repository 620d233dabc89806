WITH series_cells AS (
    SELECT * FROM load_series
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
charging_cells AS (
    SELECT * FROM charging_weeks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (ev_home, ev_work, ev_fast))
),
cells AS (
    SELECT 'home_loads' AS dataset, metric, value FROM home_loads
    UNION ALL SELECT 'load_series', metric, value FROM series_cells
    UNION ALL SELECT 'solar_profiles', 'electricity_pv', electricity_pv FROM solar_profiles
    UNION ALL SELECT 'charging_weeks', metric, value FROM charging_cells
)
SELECT dataset, metric, sum(value) AS value_sum, max(value) AS value_max, avg(value) AS value_mean,
    count(*) AS cell_count, count(*) - count(value) AS null_cells,
    (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS dataset_cells
FROM cells GROUP BY dataset, metric
