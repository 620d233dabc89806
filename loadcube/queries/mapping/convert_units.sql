WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
series_cells AS (
    SELECT * FROM load_series
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
charging_cells AS (
    SELECT * FROM charging_weeks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (ev_home, ev_work, ev_fast))
),
outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
),
cells AS (
    SELECT 'home_metric' AS dimension, metric, value FROM home_loads
    UNION ALL SELECT 'building_metric', metric, value FROM series_cells
    UNION ALL SELECT 'ev_metric', metric, value FROM charging_cells
    UNION ALL SELECT 'outlook_metric', metric, value FROM outlook_cells WHERE dataset = 'annual_use'
    UNION ALL SELECT 'solar_metric', 'installed', scaling_factor FROM solar_lookup
),
totals AS (
    SELECT c.dimension, metric, unit, sum(value) AS stored,
        CASE unit
            WHEN 'kWh' THEN 1e-3 WHEN 'MWh' THEN 1 WHEN 'trillion_btu' THEN 1e9 / 3412.14163
        END AS factor
    FROM cells c LEFT JOIN records r ON r.dimension = c.dimension AND r.id = c.metric
    GROUP BY ALL
)
SELECT dimension, metric, unit, stored, stored * factor AS mwh, factor IS NOT NULL AS convertible
FROM totals
