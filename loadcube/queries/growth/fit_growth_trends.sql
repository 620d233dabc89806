WITH yearly AS (
    SELECT geography, sector, TRY_CAST(model_year AS INT) AS year, sum(scaling_factor) AS kw
    FROM solar_lookup
    WHERE regexp_full_match(model_year, '[0-9]{4}') AND isfinite(scaling_factor)
    GROUP BY ALL HAVING kw > 0
),
fitted AS (
    SELECT geography, sector, count(*) AS points, regr_slope(ln(kw), year) AS slope,
        regr_intercept(ln(kw), year) AS intercept
    FROM yearly GROUP BY ALL HAVING count(*) >= 2
)
SELECT geography, sector, points, exp(slope) - 1 AS rate, exp(intercept + slope * 2030) AS kw_2030,
    exp(intercept + slope * 2060) AS kw_2060
FROM fitted
