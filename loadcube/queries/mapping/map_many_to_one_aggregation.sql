SELECT t.county AS geography, model_year, sector, subsector,
    if(regexp_full_match(model_year, '[0-9]{4}'), TRY_CAST(model_year AS INT), NULL) AS time_year,
    sum(scaling_factor) AS value
FROM solar_lookup l
JOIN tracts t ON t.id = l.geography AND t.county IS NOT NULL
GROUP BY ALL
