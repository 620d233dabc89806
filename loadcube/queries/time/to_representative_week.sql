WITH hourly AS (
    SELECT id, ts AT TIME ZONE 'Etc/GMT+5' AS wall, avg(electricity_pv) AS reading
    FROM solar_profiles WHERE electricity_pv IS NOT NULL GROUP BY ALL
)
SELECT id, month(wall)::INT AS month, (isodow(wall) - 1)::INT AS day_of_week,
    hour(wall)::INT AS hour, count(*) AS readings, avg(reading) AS mean_pv,
    min(reading) AS min_pv, max(reading) AS max_pv
FROM hourly GROUP BY ALL
