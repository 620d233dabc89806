WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
)
SELECT * FROM home_loads
WHERE subsector IN (
        SELECT from_id FROM edges e
        JOIN records r ON r.dimension = 'subsector' AND r.id = e.to_id
        WHERE mapping = 'home_type_to_subsector' AND 'x' IN (in_com, in_res))
    AND metric IN (
        SELECT from_id FROM edges e
        JOIN records r ON r.dimension = 'end_use' AND r.id = e.to_id
        WHERE mapping = 'home_metric_to_end_use' AND 'x' IN (in_com, in_ind))
