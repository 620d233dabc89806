WITH slots AS (
    SELECT geography, subsector, model_year, month, day_of_week, hour, count(*) AS n,
        month BETWEEN 1 AND 12 AND day_of_week BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23 AS fits
    FROM charging_weeks GROUP BY ALL
),
months AS (
    SELECT geography, subsector, model_year, count(*) FILTER (fits) AS filled,
        count(*) FILTER (fits AND n > 1) AS repeated, sum(if(fits, 0, n)) AS invalid
    FROM slots GROUP BY geography, subsector, model_year, month
)
SELECT geography, subsector, model_year, (2016 - sum(filled))::BIGINT AS missing_slots,
    sum(repeated)::BIGINT AS repeated_slots, sum(invalid)::BIGINT AS invalid_rows,
    count(*) FILTER (filled = 168 AND repeated = 0) AS complete_months
FROM months GROUP BY ALL
HAVING missing_slots + repeated_slots + invalid_rows > 0
