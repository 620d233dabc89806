WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
)
SELECT t.county AS geography, l.sector, s.to_id AS subsector, 'pv_profile' AS metric,
    y.to_id AS model_year,
    TIMESTAMPTZ '2012-01-01 05:00:00+00' + to_microseconds((
        (epoch_us(p.ts) - epoch_us(TIMESTAMPTZ '2012-01-01 05:00:00+00'))
        % 31_622_400_000_000 + 31_622_400_000_000) % 31_622_400_000_000) AS ts,
    sum(electricity_pv * s.weight * y.weight) AS value
FROM solar_profiles p
JOIN solar_lookup l ON l.id = p.id
JOIN tracts t ON t.id = l.geography AND t.county IS NOT NULL
JOIN edges s ON s.mapping = 'panel_to_subsector' AND s.from_id = l.subsector
JOIN edges y ON y.mapping = 'solar_year_to_model_year' AND y.from_id = l.model_year
WHERE y.to_id = '2030'
GROUP BY ALL
