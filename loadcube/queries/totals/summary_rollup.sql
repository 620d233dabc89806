WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
charging_cells AS (
    SELECT * FROM charging_weeks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (ev_home, ev_work, ev_fast))
),
cells AS (
    SELECT 'buildings' AS source, t.county, metric AS own_metric, value * 1000 AS value
    FROM building_cells c
    JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
    WHERE metric IN ('bld_cooling', 'bld_fans')
    UNION ALL
    SELECT 'homes', to_id, metric, value FROM home_loads
    JOIN (SELECT DISTINCT from_id, to_id FROM edges WHERE mapping = 'home_county_to_county')
        ON from_id = geography
    WHERE metric IN ('el_plug', 'el_cool', 'el_heat')
    UNION ALL SELECT 'charging', geography, metric, value FROM charging_cells
),
by_place AS (
    SELECT *, unnest([county, 'overall']) AS geography FROM cells
),
by_dataset AS (
    SELECT *, unnest([source, 'buildings_homes', 'total']) AS dataset FROM by_place
),
by_metric AS (
    SELECT *, unnest([own_metric, 'electricity']) AS metric FROM by_dataset
)
SELECT geography, dataset, metric, sum(value) AS value_sum, max(value) AS value_max,
    avg(value) AS value_mean, count(*) AS cell_count
FROM by_metric
WHERE (dataset <> 'buildings_homes' OR source <> 'charging')
    AND (dataset <> 'total' OR metric = 'electricity')
GROUP BY ALL
