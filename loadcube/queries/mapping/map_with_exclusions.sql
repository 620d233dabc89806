WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
pairs AS (
    SELECT * FROM load_series JOIN load_lookup USING (id)
)
SELECT t.county AS geography, r.to_id AS subsector, ts,
    sum(bld_cooling * s.weight * r.weight) AS bld_cooling,
    sum(bld_fans * s.weight * r.weight) AS bld_fans,
    sum(bld_heating * s.weight * r.weight) AS bld_heating
FROM pairs p
JOIN tracts t ON t.id = p.geography AND t.county IS NOT NULL
JOIN edges s ON s.mapping = 'building_type_to_subsector' AND s.from_id = p.subsector
JOIN edges r ON r.mapping = 'subsector_to_trade' AND r.from_id = s.to_id
GROUP BY ALL
