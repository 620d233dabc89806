WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
bins AS (
    SELECT concat_ws('+', h.id, i.id, s.id, b.id, r.id) AS id, h.id AS household, i.id AS income,
        s.id AS setting, b.id AS body, r.id AS battery_range
    FROM records h
    JOIN records i ON i.dimension = 'ev_income'
    JOIN records s ON s.dimension = 'ev_setting'
    JOIN records b ON b.dimension = 'ev_body'
    JOIN records r ON r.dimension = 'ev_range'
    WHERE h.dimension = 'ev_household'
)
SELECT *,
    id IN (SELECT id FROM records WHERE dimension = 'ev_bin') AS listed,
    (SELECT count(*) FROM charging_weeks WHERE subsector = bins.id) AS fact_rows
FROM bins
