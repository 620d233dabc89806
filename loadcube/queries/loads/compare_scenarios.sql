WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
),
hourly AS (
    SELECT s.to_id AS state, m.fuel_id, scenario, ts, sum(value * g.weight * s.weight) AS kwh
    FROM home_loads
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = geography
    JOIN edges s ON s.mapping = 'county_to_state' AND s.from_id = g.to_id
    JOIN records m ON m.dimension = 'home_metric' AND m.id = metric AND m.fuel_id IS NOT NULL
    WHERE value IS NOT NULL AND scenario IN ('as_built', 'heat_pumps')
    GROUP BY ALL
)
SELECT state, fuel_id,
    coalesce(sum(kwh) FILTER (scenario = 'as_built'), 0) AS base_kwh,
    coalesce(sum(kwh) FILTER (scenario = 'heat_pumps'), 0) AS other_kwh,
    coalesce(max(kwh) FILTER (scenario = 'as_built'), 0) AS base_peak,
    coalesce(max(kwh) FILTER (scenario = 'heat_pumps'), 0) AS other_peak,
    if(base_kwh > 0, other_kwh / base_kwh, NULL) AS energy_ratio,
    if(base_peak > 0, other_peak / base_peak, NULL) AS peak_ratio
FROM hourly GROUP BY state, fuel_id
