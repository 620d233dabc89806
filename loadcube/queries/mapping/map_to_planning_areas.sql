WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
)
SELECT a.to_id AS area, sector, metric, c.ts - INTERVAL 1 HOUR AS ts, sum(value * a.weight) AS value
FROM building_cells c
JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
JOIN edges a ON a.mapping = 'county_to_area' AND a.from_id = t.county
GROUP BY ALL
