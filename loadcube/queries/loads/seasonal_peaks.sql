WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
records AS (SELECT DISTINCT dimension, id, state FROM dimension_records),
buildings AS (
    SELECT t.county, ts - INTERVAL 1 HOUR AS ts,
        1000 * sum(coalesce(bld_cooling + bld_fans, bld_cooling, bld_fans)) AS buildings
    FROM year_series JOIN year_lookup l USING (id) JOIN tracts t ON t.id = l.geography
    GROUP BY ALL
),
cells AS (
    SELECT buildings.*, s.id AS scenario FROM buildings, records s WHERE s.dimension = 'scenario'
    UNION ALL BY NAME
    SELECT g.to_id AS county, ts, value * g.weight * s.weight AS homes, s.to_id AS scenario
    FROM year_homes
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = geography
    JOIN edges s ON s.mapping = 'home_scenario_to_scenario' AND s.from_id = scenario
    WHERE metric IN ('el_plug', 'el_cool', 'el_heat')
),
numbered AS (
    SELECT *, floor((epoch(ts) - epoch(TIMESTAMP '2012-01-01 05:00')) / 3600)::BIGINT AS hour
    FROM cells WHERE coalesce(buildings, homes) IS NOT NULL
),
loads AS (
    SELECT c.state, scenario, (hour % 8784 + 8784) % 8784 AS slot,
        coalesce(sum(buildings), 0) AS buildings, coalesce(sum(homes), 0) AS homes
    FROM numbered JOIN records c ON c.dimension = 'county' AND c.id = county AND c.state IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT *, buildings + homes AS total,
        month(TIMESTAMP '2012-01-01' + to_hours(slot))::INT AS month
    FROM loads
),
peaks AS (
    SELECT state, scenario, month, count(*) OVER w AS hours, sum(total) OVER w AS kwh,
        TIMESTAMPTZ '2012-01-01 05:00:00+00' + to_hours(slot) AS peak_ts, total AS peak_kwh,
        buildings AS peak_buildings_kwh, homes AS peak_homes_kwh
    FROM months
    WINDOW w AS (PARTITION BY state, scenario, month)
    QUALIFY row_number() OVER (w ORDER BY round(total, 6) DESC, slot) = 1
)
SELECT *,
    row_number() OVER (PARTITION BY state, scenario ORDER BY round(peak_kwh, 6) DESC, peak_ts) = 1
        AS is_annual_peak
FROM peaks
