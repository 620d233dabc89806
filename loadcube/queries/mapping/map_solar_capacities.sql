WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
)
SELECT t.county AS geography, l.sector, s.to_id AS subsector, m.to_id AS metric,
    y.to_id AS model_year,
    if(regexp_full_match(y.to_id, '[0-9]{4}'), TRY_CAST(y.to_id AS INT), NULL) AS time_year,
    sum(scaling_factor * s.weight * y.weight * m.weight) AS value
FROM solar_lookup l
JOIN tracts t ON t.id = l.geography AND t.county IS NOT NULL
JOIN edges s ON s.mapping = 'panel_to_subsector' AND s.from_id = l.subsector
JOIN edges y ON y.mapping = 'solar_year_to_model_year' AND y.from_id = l.model_year
JOIN edges m ON m.mapping = 'solar_metric_to_capacity_base' AND m.from_id = 'installed'
JOIN records b ON b.dimension = 'capacity_base' AND b.id = m.to_id
GROUP BY ALL
