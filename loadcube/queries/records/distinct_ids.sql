WITH stored_rows AS (
    SELECT 'home_loads' AS table_name, * FROM home_loads
    UNION ALL BY NAME SELECT 'load_lookup' AS table_name, * FROM load_lookup
    UNION ALL BY NAME SELECT 'solar_lookup' AS table_name, * FROM solar_lookup
    UNION ALL BY NAME SELECT 'charging_weeks' AS table_name, * FROM charging_weeks
),
ids AS (
    SELECT table_name, 'geography' AS dimension, geography AS id FROM stored_rows
    UNION ALL SELECT table_name, 'subsector', subsector FROM stored_rows
    UNION ALL SELECT table_name, 'sector', sector FROM stored_rows
    WHERE table_name IN ('load_lookup', 'solar_lookup')
    UNION ALL SELECT table_name, 'model_year', model_year FROM stored_rows
    WHERE table_name IN ('solar_lookup', 'charging_weeks')
    UNION ALL SELECT 'home_loads', 'metric', metric FROM home_loads
    UNION ALL SELECT 'home_loads', 'scenario', scenario FROM home_loads
)
SELECT *, count(*) AS row_count FROM ids GROUP BY ALL
