WITH RECURSIVE steps AS (
    SELECT [from_dimension, from_id] AS source, [to_dimension, to_id] AS target,
        coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
    UNION ALL SELECT ['tract', id], ['county', county], 1 FROM tracts WHERE county IS NOT NULL
),
walks AS (
    SELECT [source, target] AS nodes, weight FROM steps
    UNION ALL
    SELECT list_append(nodes, target), walks.weight * steps.weight
    FROM walks JOIN steps ON source = nodes[-1] AND NOT list_contains(nodes, target)
)
SELECT nodes[1][1] AS from_dimension, nodes[1][2] AS from_id, nodes[-1][1] AS to_dimension,
    nodes[-1][2] AS to_id, (len(nodes) - 1)::INT AS hops, count(*) AS paths,
    sum(weight) AS from_fraction
FROM (
    SELECT * FROM walks WHERE nodes[1][1] <> nodes[-1][1]
    QUALIFY len(nodes) = min(len(nodes)) OVER (PARTITION BY nodes[1], nodes[-1]))
GROUP BY ALL
