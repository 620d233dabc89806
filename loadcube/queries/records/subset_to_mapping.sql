WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
matrix AS (
    SELECT dimension, id, in_com, in_res, in_trans, in_ind
    FROM records WHERE dimension IN ('subsector', 'end_use')
),
members AS (
    SELECT dimension, id, selector
    FROM matrix UNPIVOT (mark FOR selector IN (in_com, in_res, in_trans, in_ind))
    WHERE mark = 'x'
)
SELECT dimension, id AS from_id, selector AS to_id,
    (count(selector) OVER (PARTITION BY dimension, id))::INT AS memberships
FROM matrix LEFT JOIN members USING (dimension, id)
