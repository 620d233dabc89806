WITH selected AS (
    SELECT 'county' AS dimension, unnest(['03902', '03904', '04902', '04904']) AS id
    UNION ALL SELECT 'subsector', unnest(['clinic', 'office_tower', 'house', 'ev_car'])
    UNION ALL SELECT 'end_use', unnest(['room_cooling', 'heat_gas', 'ev_slow'])
),
feeders AS (
    SELECT mapping, from_id FROM mapping_edges
    JOIN selected ON to_id = id AND ends_with(mapping, '_to_' || dimension)
),
kept_tracts AS (
    SELECT * FROM tracts WHERE county IN (SELECT id FROM selected WHERE dimension = 'county')
),
kept_lookup AS (
    SELECT * FROM load_lookup
    WHERE geography IN (SELECT id FROM kept_tracts)
        AND subsector IN (SELECT from_id FROM feeders WHERE mapping = 'building_type_to_subsector')
),
items AS (
    SELECT 'dimension_records' AS table_name, dimension AS item FROM dimension_records r
    WHERE dimension NOT IN (SELECT dimension FROM selected)
        OR id IN (SELECT id FROM selected s WHERE s.dimension = r.dimension)
    UNION ALL
    SELECT 'mapping_edges', mapping FROM mapping_edges
    WHERE (from_dimension NOT IN (SELECT dimension FROM selected)
            OR from_id IN (SELECT id FROM selected WHERE dimension = from_dimension))
        AND (to_dimension NOT IN (SELECT dimension FROM selected)
            OR to_id IN (SELECT id FROM selected WHERE dimension = to_dimension))
    UNION ALL SELECT 'tracts', county FROM kept_tracts
    UNION ALL SELECT 'load_lookup', geography FROM kept_lookup
    UNION ALL
    SELECT 'load_series', id::VARCHAR FROM load_series WHERE id IN (SELECT id FROM kept_lookup)
    UNION ALL
    SELECT 'home_loads', geography FROM home_loads
    WHERE geography IN (SELECT from_id FROM feeders WHERE mapping = 'home_county_to_county')
        AND subsector IN (SELECT from_id FROM feeders WHERE mapping = 'home_type_to_subsector')
        AND metric IN (SELECT from_id FROM feeders WHERE mapping = 'home_metric_to_end_use')
    UNION ALL
    SELECT 'charging_weeks', geography FROM charging_weeks
    WHERE geography IN (SELECT id FROM selected WHERE dimension = 'county')
        AND subsector IN (SELECT from_id FROM feeders WHERE mapping = 'ev_bin_to_subsector')
)
SELECT table_name, item, count(*) AS row_count FROM items GROUP BY ALL
