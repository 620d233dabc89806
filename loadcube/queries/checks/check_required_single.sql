WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
),
wanted AS (
    SELECT 'homes' AS dataset, dimension, id FROM records
    WHERE dimension IN ('county', 'scenario') OR (dimension = 'end_use' AND in_res = 'x')
    UNION SELECT 'solar', dimension, id FROM records WHERE dimension IN ('county', 'model_year')
    UNION SELECT 'solar', 'subsector', 'rooftop'
    UNION SELECT 'solar', 'sector', unnest(['res', 'com'])
),
supplied AS (
    SELECT 'homes', 'county', e.to_id FROM home_loads
    JOIN edges e ON e.mapping = 'home_county_to_county' AND e.from_id = geography
    UNION SELECT 'homes', 'scenario', e.to_id FROM home_loads
    JOIN edges e ON e.mapping = 'home_scenario_to_scenario' AND e.from_id = scenario
    UNION SELECT 'homes', 'end_use', e.to_id FROM home_loads
    JOIN edges e ON e.mapping = 'home_metric_to_end_use' AND e.from_id = metric
    UNION SELECT 'solar', 'county', t.county FROM solar_lookup JOIN tracts t ON t.id = geography
    UNION SELECT 'solar', 'model_year', e.to_id FROM solar_lookup
    JOIN edges e ON e.mapping = 'solar_year_to_model_year' AND e.from_id = model_year
    UNION SELECT 'solar', 'subsector', e.to_id FROM solar_lookup
    JOIN edges e ON e.mapping = 'panel_to_subsector' AND e.from_id = subsector
    UNION SELECT 'solar', 'sector', sector FROM solar_lookup
)
SELECT * FROM wanted EXCEPT SELECT * FROM supplied
