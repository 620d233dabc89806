WITH outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
),
annual AS (
    SELECT geography, time_year, if(time_year = 2040, 8784, 8760) AS hours, sum(value) AS total
    FROM outlook_cells
    WHERE dataset = 'annual_use' AND metric <> 'gas_warm' AND time_year IN (2040, 2050)
    GROUP BY ALL
)
SELECT geography, time_year,
    make_timestamptz(time_year, 1, 1, 5, 0, 0, 'UTC') + to_hours(unnest(range(hours))) AS ts,
    total / hours AS value
FROM annual
