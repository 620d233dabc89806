WITH outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
),
ends AS (
    SELECT geography, subsector, metric,
        max(value) FILTER (time_year = 2018) AS first_value,
        max(value) FILTER (time_year = 2050) AS last_value
    FROM outlook_cells WHERE dataset = 'annual_use' GROUP BY ALL
)
SELECT *,
    CASE
        WHEN first_value = 0 AND last_value = 0 THEN 0
        WHEN first_value <> 0 AND last_value / first_value >= 0 THEN
            pow(last_value / first_value, 1 / 32) - 1
    END AS rate
FROM ends
