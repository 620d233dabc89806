WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
annual AS (
    SELECT k.state, TRY_CAST(model_year AS INT) AS time_year,
        if(model_year = '2040', 8784, 8760) AS hours, sum(scaling_factor) AS kw
    FROM solar_lookup l
    JOIN tracts t ON t.id = l.geography AND t.county IS NOT NULL
    JOIN records k ON k.dimension = 'county' AND k.id = t.county AND k.state IS NOT NULL
    WHERE model_year IN ('2040', '2050')
    GROUP BY ALL
)
SELECT state, time_year,
    make_timestamptz(time_year, 1, 1, 5, 0, 0, 'UTC') + to_hours(unnest(range(hours))) AS ts, kw
FROM annual
