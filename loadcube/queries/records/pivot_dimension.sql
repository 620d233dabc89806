SELECT geography, sector, subsector,
    sum(scaling_factor) FILTER (model_year = '2020') AS kw_2020,
    sum(scaling_factor) FILTER (model_year = '2028') AS kw_2028,
    sum(scaling_factor) FILTER (model_year = '2032') AS kw_2032,
    sum(scaling_factor) FILTER (model_year = '2040') AS kw_2040,
    sum(scaling_factor) FILTER (model_year = '2050') AS kw_2050
FROM solar_lookup GROUP BY ALL
