WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
)
SELECT DISTINCT t.id AS geography, s.from_id AS subsector, o.metric, o.geography AS division,
    o.subsector AS outlook_type, o.value AS rate
FROM tracts t
JOIN edges g ON g.mapping = 'county_to_state' AND g.from_id = t.county
JOIN edges d ON d.mapping = 'state_to_division' AND d.from_id = g.to_id
JOIN outlook_cells o ON o.geography = d.to_id AND dataset = 'growth_rate' AND time_year IS NULL
JOIN edges s ON s.mapping = 'subsector_to_outlook_type' AND s.to_id = o.subsector
