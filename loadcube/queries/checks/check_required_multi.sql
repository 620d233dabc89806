WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
),
pairs AS (
    SELECT * FROM load_series JOIN load_lookup USING (id)
),
wanted AS (
    SELECT c.id AS geography, 'com' AS sector, s.id AS subsector
    FROM records c JOIN records s ON s.dimension = 'subsector' AND s.in_com = 'x'
    WHERE c.dimension = 'county'
    UNION SELECT id, 'res', 'flats' FROM records WHERE dimension = 'county'
),
supplied AS (
    SELECT DISTINCT t.county AS geography, p.sector, s.to_id AS subsector
    FROM pairs p
    JOIN tracts t ON t.id = p.geography AND t.county IS NOT NULL
    JOIN edges s ON s.mapping = 'building_type_to_subsector' AND s.from_id = p.subsector
)
SELECT *, geography IN (SELECT geography FROM supplied) AS county_has_data
FROM (SELECT * FROM wanted EXCEPT SELECT * FROM supplied)
