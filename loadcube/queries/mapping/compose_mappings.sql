WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
)
SELECT t.id AS from_id, r.to_id, sum(a.weight * r.weight) AS from_fraction, count(*) AS paths
FROM tracts t
JOIN edges a ON a.mapping = 'county_to_area' AND a.from_id = t.county
JOIN edges r ON r.mapping = 'area_to_region' AND r.from_id = a.to_id
GROUP BY ALL
