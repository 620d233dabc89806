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
)
SELECT county, scenario, ts, kwh, row_number() OVER falling AS hour_rank,
    row_number() OVER falling / count(*) OVER series AS time_share,
    if(sum(kwh) OVER series > 0, sum(kwh) OVER falling / sum(kwh) OVER series, NULL) AS energy_share
FROM county_loads
WINDOW series AS (PARTITION BY county, scenario),
    falling AS (PARTITION BY county, scenario ORDER BY round(kwh, 6) DESC, ts)
