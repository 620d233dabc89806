WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
),
clocks AS (
    SELECT DISTINCT id, time_zone FROM dimension_records
    WHERE dimension = 'county' AND time_zone IN (SELECT name FROM pg_timezone_names())
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
charging_cells AS (
    SELECT * FROM charging_weeks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (ev_home, ev_work, ev_fast))
),
week_grid AS (
    SELECT TIMESTAMPTZ '2012-10-29 06:00:00+00' + to_hours(n) AS ts FROM range(168) r(n)
),
units AS (
    SELECT dimension, id,
        CASE unit WHEN 'kWh' THEN 1 WHEN 'MWh' THEN 1000 ELSE 1e12 / 3412.14163 END AS kwh
    FROM records WHERE unit IN ('kWh', 'MWh', 'trillion_btu')
),
calendar AS (
    SELECT id AS county, ts - INTERVAL 1 HOUR AS start,
        month(start AT TIME ZONE time_zone) AS month,
        (24 * (isodow(start AT TIME ZONE time_zone) - 1) + hour(start AT TIME ZONE time_zone) + 1)
            % 168 AS slot
    FROM clocks JOIN week_grid ON true
),
loads AS (
    SELECT t.county, m.to_id AS end_use,
        TIMESTAMPTZ '2012-10-29 05:00:00+00' + to_microseconds((
            (epoch_us(c.ts - INTERVAL 1 HOUR) - epoch_us(TIMESTAMPTZ '2012-10-29 05:00:00+00'))
            % 604_800_000_000 + 604_800_000_000) % 604_800_000_000) AS start,
        value * u.kwh * s.weight * m.weight * y.weight AS kwh
    FROM building_cells c
    JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
    JOIN edges s ON s.mapping = 'building_type_to_subsector' AND s.from_id = c.subsector
    JOIN edges m ON m.mapping = 'building_metric_to_end_use' AND m.from_id = c.metric
    JOIN edges y ON y.mapping = 'building_year_to_model_year' AND y.from_id = '2012'
    JOIN units u ON u.dimension = 'building_metric' AND u.id = c.metric
    WHERE y.to_id = '2040'
    UNION ALL
    SELECT k.county, m.to_id, k.start, value * u.kwh * s.weight * m.weight
    FROM charging_cells c
    JOIN edges s ON s.mapping = 'ev_bin_to_subsector' AND s.from_id = c.subsector
    JOIN edges m ON m.mapping = 'ev_metric_to_end_use' AND m.from_id = c.metric
    JOIN units u ON u.dimension = 'ev_metric' AND u.id = c.metric
    JOIN calendar k
        ON k.county = c.geography AND k.month = c.month AND k.slot = 24 * day_of_week + hour
    WHERE model_year = '2040' AND day_of_week BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23
),
hourly AS (
    SELECT r.to_id AS id, e.fuel_id, start, sum(kwh * s.weight * d.weight * r.weight) AS kwh
    FROM loads
    JOIN edges s ON s.mapping = 'county_to_state' AND s.from_id = county
    JOIN edges d ON d.mapping = 'state_to_division' AND d.from_id = s.to_id
    JOIN edges r ON r.mapping = 'division_to_region' AND r.from_id = d.to_id
    JOIN records e ON e.dimension = 'end_use' AND e.id = end_use AND e.fuel_id IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(r.name, h.id) AS region, h.fuel_id, max(kwh) AS peak_kwh
FROM hourly h
LEFT JOIN records r ON r.dimension = 'region' AND r.id = h.id
GROUP BY h.id, r.name, h.fuel_id
