WITH used AS (
    SELECT 'home_county' AS dimension, geography AS id FROM home_loads
    UNION ALL SELECT 'home_type', subsector FROM home_loads
    UNION ALL SELECT 'home_scenario', scenario FROM home_loads
    UNION ALL SELECT 'home_metric', metric FROM home_loads
    UNION ALL SELECT 'county', geography FROM charging_weeks
    UNION ALL SELECT 'ev_bin', subsector FROM charging_weeks
    UNION ALL SELECT 'building_type', subsector FROM load_lookup
    UNION ALL SELECT 'tract', geography FROM load_lookup
),
known AS (
    SELECT dimension, id, count(*) AS copies FROM dimension_records
    WHERE dimension IN ('home_county', 'home_type', 'home_scenario', 'home_metric', 'county',
        'ev_bin', 'building_type')
    GROUP BY ALL
    UNION ALL SELECT 'tract', id, count(*) FROM tracts GROUP BY ALL
)
SELECT dimension, if(id IS NULL, 'null_id', 'unknown_id') AS problem, id, count(*) AS row_count
FROM used ANTI JOIN known USING (dimension, id) GROUP BY ALL
UNION ALL SELECT dimension, 'unused_record', id, 0 FROM known ANTI JOIN used USING (dimension, id)
UNION ALL SELECT dimension, 'duplicate_record', id, copies FROM known WHERE copies > 1
