WITH known AS (
    SELECT geography, sector, subsector, TRY_CAST(model_year AS INT) AS year,
        sum(scaling_factor) AS kw
    FROM solar_lookup
    WHERE regexp_full_match(model_year, '[0-9]{4}') AND scaling_factor IS NOT NULL
    GROUP BY ALL
),
wanted AS (
    SELECT geography, sector, subsector,
        unnest(generate_series(min(year), max(year)))::INT AS time_year
    FROM known GROUP BY geography, sector, subsector
),
bracketed AS (
    SELECT geography, sector, subsector, time_year,
        max(year) FILTER (year <= time_year) AS lower_year,
        min(year) FILTER (year >= time_year) AS upper_year,
        arg_max(kw, year) FILTER (year <= time_year) AS lower_kw,
        arg_min(kw, year) FILTER (year >= time_year) AS upper_kw
    FROM wanted JOIN known USING (geography, sector, subsector)
    GROUP BY geography, sector, subsector, time_year
)
SELECT geography, sector, subsector, time_year, lower_year, upper_year,
    (time_year - lower_year) / greatest(upper_year - lower_year, 1) AS upper_weight,
    (1 - upper_weight) * lower_kw + upper_weight * upper_kw AS value
FROM bracketed
