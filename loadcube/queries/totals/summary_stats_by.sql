WITH building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
charging_cells AS (
    SELECT * FROM charging_weeks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (ev_home, ev_work, ev_fast))
),
cells AS (
    SELECT 'homes' AS dataset, geography, metric, value FROM home_loads
    UNION ALL SELECT 'buildings', geography, metric, value FROM building_cells
    UNION ALL SELECT 'charging', geography, metric, value FROM charging_cells
)
SELECT dataset, geography, metric, sum(value) AS value_sum, max(value) AS value_max,
    avg(value) AS value_mean, count(*) AS cell_count, count(*) - count(value) AS null_cells,
    (sum(count(*)) OVER (PARTITION BY dataset, geography))::BIGINT AS dataset_cells
FROM cells GROUP BY dataset, geography, metric
