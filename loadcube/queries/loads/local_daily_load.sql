WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
clocks AS (
    SELECT DISTINCT id, time_zone FROM dimension_records
    WHERE dimension = 'county' AND time_zone IN (SELECT name FROM pg_timezone_names())
),
county_loads AS (
    SELECT g.to_id AS county, scenario, ts, sum(value * g.weight) AS kwh
    FROM home_loads
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = geography
    WHERE metric IN ('el_plug', 'el_cool', 'el_heat') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT l.county, l.scenario, (l.ts AT TIME ZONE z.time_zone)::DATE AS day, count(*) AS hours,
    sum(l.kwh) AS kwh, max(l.kwh) AS peak_kwh,
    if(max(l.kwh) > 0, sum(l.kwh) / (count(*) * max(l.kwh)), NULL) AS load_factor,
    round(max(l.kwh - p.kwh), 6) AS max_ramp
FROM county_loads l
JOIN clocks z ON z.id = l.county
LEFT JOIN county_loads p
    ON p.county = l.county AND p.scenario = l.scenario AND p.ts = l.ts - INTERVAL 1 HOUR
GROUP BY 1, 2, 3
