WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
),
members AS (
    SELECT id, fuel_id, selector
    FROM records UNPIVOT (mark FOR selector IN (in_com, in_res, in_trans, in_ind))
    WHERE dimension = 'end_use' AND mark = 'x'
)
SELECT selector, fuel_id, scenario, ts, sum(value * m.weight / 1000) AS mwh
FROM home_loads
JOIN edges m ON m.mapping = 'home_metric_to_end_use' AND m.from_id = metric
JOIN members ON members.id = m.to_id
GROUP BY ALL
