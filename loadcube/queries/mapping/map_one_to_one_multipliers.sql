WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
pairs AS (
    SELECT * FROM load_series JOIN load_lookup USING (id)
)
SELECT geography, sector, e.to_id AS subsector, ts, bld_cooling * weight AS bld_cooling,
    bld_fans * weight AS bld_fans, bld_heating * weight AS bld_heating
FROM pairs p
JOIN edges e ON e.mapping = 'building_type_to_subsector' AND e.from_id = p.subsector
