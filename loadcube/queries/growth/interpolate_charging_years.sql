WITH cells AS (
    SELECT * FROM charging_weeks UNPIVOT (value FOR metric IN (ev_home, ev_work, ev_fast))
    WHERE regexp_full_match(model_year, '[0-9]{4}')
),
known AS (
    SELECT geography, metric, month, model_year::INT AS year, sum(value) AS value
    FROM cells GROUP BY ALL
),
spans AS (
    SELECT *, lead(year, 1, year + 1) OVER series AS next_year,
        lead(value, 1, value) OVER series AS next_value
    FROM known WINDOW series AS (PARTITION BY geography, metric, month ORDER BY year)
),
steps AS (SELECT *, unnest(range(next_year - year)) AS step FROM spans)
SELECT geography, metric, (year + step)::VARCHAR AS model_year, month,
    value + (next_value - value) * step / (next_year - year) AS value
FROM steps
