WITH edges AS (
    SELECT DISTINCT mapping, from_id, to_id FROM mapping_edges WHERE to_id IS NOT NULL
),
cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
    WHERE dataset = 'growth_rate' AND time_year IS NULL
),
counties AS (
    SELECT DISTINCT s.from_id AS county, d.to_id AS division
    FROM edges s JOIN edges d ON d.from_id = s.to_id
    WHERE s.mapping = 'county_to_state' AND d.mapping = 'state_to_division'
)
SELECT a.to_id AS area, subsector, u.to_id AS metric, avg(value) AS rate, count(value) AS rate_count
FROM cells
JOIN counties ON division = geography
JOIN edges a ON a.mapping = 'county_to_area' AND a.from_id = county
JOIN edges u ON u.mapping = 'outlook_metric_to_outlook_use' AND u.from_id = cells.metric
GROUP BY a.to_id, subsector, u.to_id
