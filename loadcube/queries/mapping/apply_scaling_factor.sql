WITH records AS (
    SELECT DISTINCT * FROM dimension_records
)
SELECT s.region, model_year, ts, sum(electricity_pv * coalesce(scaling_factor, 1)) AS kwh
FROM solar_profiles p
JOIN solar_lookup l ON l.id = p.id
JOIN tracts t ON t.id = l.geography AND t.county IS NOT NULL
JOIN records k ON k.dimension = 'county' AND k.id = t.county
JOIN records s ON s.dimension = 'state' AND s.id = k.state AND s.region IS NOT NULL
GROUP BY ALL
