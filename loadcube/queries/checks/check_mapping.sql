WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
live AS (
    SELECT *, coalesce(mapping_type, 'many_to_one_aggregation') AS kind,
        count(DISTINCT to_id) OVER (PARTITION BY mapping, from_id) AS targets,
        count(DISTINCT from_id) OVER (PARTITION BY mapping, to_id) AS sources,
        sum(coalesce(from_fraction, 1)) OVER (PARTITION BY mapping, to_id) AS blend
    FROM mapping_edges WHERE to_id IS NOT NULL
)
SELECT mapping, 'duplicate_edge' AS problem, from_id, to_id
FROM mapping_edges GROUP BY ALL HAVING count(*) > 1
UNION
SELECT mapping, 'unknown_source', from_id, NULL
FROM mapping_edges ANTI JOIN records ON dimension = from_dimension AND id = from_id
UNION
SELECT mapping, 'uncovered_source', id, NULL
FROM (
    SELECT mapping, id FROM mapping_edges JOIN records ON dimension = from_dimension
    EXCEPT SELECT mapping, from_id FROM mapping_edges)
UNION
SELECT mapping, 'unknown_target', NULL, to_id
FROM live ANTI JOIN records ON dimension = to_dimension AND id = to_id
UNION
SELECT mapping, 'source_repeated', from_id, NULL FROM live
WHERE targets > 1 AND (kind = 'many_to_one_aggregation' OR starts_with(kind, 'one_to_one'))
UNION
SELECT mapping, 'target_repeated', NULL, to_id FROM live
WHERE sources > 1 AND starts_with(kind, 'one_to_')
UNION
SELECT mapping, 'weight_not_one', from_id, to_id FROM live
WHERE abs(from_fraction - 1) > 1e-6 AND kind IN ('one_to_one', 'many_to_one_aggregation')
UNION
SELECT mapping, 'target_sum', NULL, to_id FROM live
WHERE abs(blend - 1) > 1e-6 AND kind = 'many_to_one_assignment'
