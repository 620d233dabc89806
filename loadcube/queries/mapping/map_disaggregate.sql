WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
),
weights AS (
    SELECT c.geography, k.state, sum(value) AS weight
    FROM building_cells c
    JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
    JOIN records k ON k.dimension = 'county' AND k.id = t.county AND k.state IS NOT NULL
    WHERE metric IN ('bld_cooling', 'bld_fans')
    GROUP BY ALL HAVING weight > 0
),
shares AS (
    SELECT geography, state, weight / sum(weight) OVER (PARTITION BY state) AS share FROM weights
),
totals AS (
    SELECT geography AS state, metric, time_year, sum(value) AS total
    FROM outlook_cells WHERE dataset = 'annual_use' AND time_year IS NOT NULL GROUP BY ALL
)
SELECT geography, state, metric, time_year, share, total * share AS value
FROM shares JOIN totals USING (state)
