WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
)
SELECT d.to_id AS division, sector, metric, e.to_id AS model_year,
    sum(value * s.weight * d.weight * y.weight * e.weight) AS value
FROM building_cells c
JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
JOIN edges s ON s.mapping = 'county_to_state' AND s.from_id = t.county
JOIN edges d ON d.mapping = 'state_to_division' AND d.from_id = s.to_id
JOIN edges y ON y.mapping = 'building_year_to_model_year' AND y.from_id = '2012'
JOIN edges e ON e.mapping = 'model_year_to_every_year' AND e.from_id = y.to_id
GROUP BY ALL
