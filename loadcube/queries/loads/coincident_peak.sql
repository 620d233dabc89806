WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM dimension_records
),
county_loads AS (
    SELECT g.to_id AS county, scenario, ts, sum(value * g.weight) AS kwh
    FROM home_loads
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = geography
    WHERE metric IN ('el_plug', 'el_cool', 'el_heat') AND value IS NOT NULL
    GROUP BY ALL
),
loads AS (
    SELECT l.*, k.state FROM county_loads l
    JOIN records k ON k.dimension = 'county' AND k.id = l.county AND k.state IS NOT NULL
),
own_peaks AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (PARTITION BY county, scenario ORDER BY round(kwh, 6) DESC, ts) = 1
),
state_peaks AS (
    SELECT * FROM (SELECT state, scenario, ts, sum(kwh) AS kwh FROM loads GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY state, scenario ORDER BY round(kwh, 6) DESC, ts) = 1
)
SELECT o.county, o.scenario, o.state, s.ts AS state_peak_ts, s.kwh AS state_peak_kwh,
    o.ts AS own_peak_ts, o.kwh AS own_peak_kwh, coalesce(l.kwh, 0) AS coincident_kwh
FROM own_peaks o
JOIN state_peaks s ON s.state = o.state AND s.scenario = o.scenario
LEFT JOIN loads l ON l.county = o.county AND l.scenario = o.scenario AND l.ts = s.ts
