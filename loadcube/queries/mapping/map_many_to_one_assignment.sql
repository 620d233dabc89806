WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
)
SELECT geography, metric, f.to_id AS model_year, sum(value * y.weight * f.weight) AS value
FROM building_cells
JOIN edges y ON y.mapping = 'building_year_to_model_year' AND y.from_id = '2012'
JOIN edges f ON f.mapping = 'model_year_to_five_year' AND f.from_id = y.to_id
GROUP BY ALL
