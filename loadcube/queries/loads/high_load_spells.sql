WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
county_loads AS (
    SELECT g.to_id AS county, scenario, ts, sum(value * g.weight) AS kwh
    FROM home_loads
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = geography
    WHERE metric IN ('el_plug', 'el_cool', 'el_heat') AND value IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, kwh > 0
        AND round(kwh, 6) >= round(0.8 * max(kwh) OVER (PARTITION BY county, scenario), 6) AS high
    FROM county_loads
),
linked AS (
    SELECT *, lag(high) OVER series AND lag(ts) OVER series = ts - INTERVAL 1 HOUR AS continues
    FROM marked WINDOW series AS (PARTITION BY county, scenario ORDER BY ts)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY county, scenario ORDER BY ts) AS spell
    FROM linked
)
SELECT county, scenario, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours,
    sum(kwh) AS kwh, max(kwh) AS peak_kwh
FROM numbered WHERE high GROUP BY county, scenario, spell
