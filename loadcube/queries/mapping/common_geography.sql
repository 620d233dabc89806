WITH RECURSIVE edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
links AS (
    SELECT DISTINCT from_id AS county, to_id AS area FROM edges WHERE mapping = 'county_to_area'
),
reach AS (
    SELECT area, area AS other FROM links
    UNION
    SELECT reach.area, far.area
    FROM reach JOIN links near ON near.area = other JOIN links far ON far.county = near.county
),
zoned AS (
    SELECT county, area, min(other) AS zone FROM links JOIN reach USING (area) GROUP BY ALL
),
zones AS (
    SELECT zone, count(DISTINCT area) AS areas, count(DISTINCT county) AS counties
    FROM zoned GROUP BY ALL
),
totals AS (
    SELECT zone, scenario, sum(value * g.weight) AS kwh
    FROM home_loads
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = geography
    JOIN (SELECT DISTINCT county, zone FROM zoned) ON county = g.to_id
    GROUP BY ALL
)
SELECT zone, scenario, areas, counties, coalesce(kwh, 0) AS kwh
FROM zones JOIN (SELECT DISTINCT scenario FROM home_loads) ON true
LEFT JOIN totals USING (zone, scenario)
