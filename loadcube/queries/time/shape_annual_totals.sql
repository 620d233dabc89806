WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
outlook_cells AS (
    SELECT * FROM outlooks
    UNPIVOT INCLUDE NULLS (value FOR metric IN (el_chill, el_vent, el_warm, el_misc, gas_warm))
),
shapes AS (
    SELECT s.to_id AS state, strftime(ts AT TIME ZONE 'Etc/GMT+5', '%u %H') AS slot,
        sum(value * g.weight * s.weight) AS weight
    FROM home_loads h
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = h.geography
    JOIN edges s ON s.mapping = 'county_to_state' AND s.from_id = g.to_id
    WHERE metric IN ('el_plug', 'el_cool', 'el_heat') AND scenario = 'as_built'
    GROUP BY ALL
),
hours AS (
    SELECT geography AS state, sum(value) AS total,
        TIMESTAMPTZ '2020-01-01 05:00:00+00' + to_hours(unnest(range(8784))) AS ts
    FROM outlook_cells
    WHERE dataset = 'annual_use' AND subsector = 'dwellings' AND time_year = 2020
        AND metric <> 'gas_warm' AND value IS NOT NULL
    GROUP BY geography
)
SELECT h.state, ts, total * coalesce(weight, 0) / sum(weight) OVER (PARTITION BY h.state) AS value
FROM hours h
LEFT JOIN shapes s ON s.state = h.state AND s.slot = strftime(ts AT TIME ZONE 'Etc/GMT+5', '%u %H')
QUALIFY sum(weight) OVER (PARTITION BY h.state) > 0
