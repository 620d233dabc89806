WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
pairs AS (
    SELECT * FROM load_series JOIN load_lookup USING (id)
)
SELECT geography, sector, subsector, ts, bld_cooling, bld_fans, bld_heating
FROM pairs
WHERE geography IN (
    SELECT t.id FROM tracts t
    JOIN edges s ON s.mapping = 'county_to_state' AND s.from_id = t.county
    WHERE s.to_id IN ('CY', 'DU'))
