WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
hourly AS (
    SELECT a.to_id AS area, scenario, metric, ts, sum(value * g.weight * a.weight) AS value
    FROM home_loads
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = geography
    JOIN edges a ON a.mapping = 'county_to_area' AND a.from_id = g.to_id
    GROUP BY ALL
)
SELECT area, scenario, metric, count(value) AS hours, sum(value) AS value_sum,
    max(value) AS value_max, avg(value) AS value_mean
FROM hourly GROUP BY ALL
