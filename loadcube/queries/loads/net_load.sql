WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
parts AS (
    SELECT 'buildings' AS source, t.county, c.ts - INTERVAL 1 HOUR AS ts, value * 1000 AS kwh
    FROM building_cells c
    JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
    WHERE metric IN ('bld_cooling', 'bld_fans')
    UNION ALL
    SELECT 'solar', t.county, ts, electricity_pv * coalesce(scaling_factor, 1)
    FROM solar_profiles p
    JOIN solar_lookup l ON l.id = p.id AND model_year = '2040'
    JOIN tracts t ON t.id = l.geography AND t.county IS NOT NULL
    UNION ALL
    SELECT 'homes', g.to_id,
        TIMESTAMPTZ '2012-10-29 05:00:00+00' + to_microseconds((
            (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2012-10-29 05:00:00+00'))
            % 604_800_000_000 + 604_800_000_000) % 604_800_000_000),
        value * g.weight
    FROM home_loads
    JOIN edges g ON g.mapping = 'home_county_to_county' AND g.from_id = geography
    WHERE scenario = 'as_built' AND metric IN ('el_plug', 'el_cool', 'el_heat')
)
SELECT county, ts,
    coalesce(sum(kwh) FILTER (source = 'buildings'), 0) AS buildings_kwh,
    coalesce(sum(kwh) FILTER (source = 'homes'), 0) AS homes_kwh,
    coalesce(sum(kwh) FILTER (source = 'solar'), 0) AS solar_kwh,
    buildings_kwh + homes_kwh - solar_kwh AS net_kwh
FROM parts
WHERE ts >= TIMESTAMPTZ '2012-10-29 05:00:00+00' AND ts < TIMESTAMPTZ '2012-11-05 05:00:00+00'
GROUP BY county, ts
