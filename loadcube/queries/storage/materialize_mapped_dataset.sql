WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
building_cells AS (
    SELECT * FROM (SELECT * FROM load_series JOIN load_lookup USING (id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
kept AS (
    SELECT t.county, s.to_id AS subsector, ts, sum(value * s.weight) AS value
    FROM building_cells c
    JOIN tracts t ON t.id = c.geography AND t.county IS NOT NULL
    JOIN edges s ON s.mapping = 'building_type_to_subsector' AND s.from_id = c.subsector
    WHERE metric IN ('bld_cooling', 'bld_fans')
    GROUP BY ALL
),
items AS (
    SELECT 'county' AS report, county AS item, value FROM kept
    UNION ALL SELECT 'subsector', subsector, value FROM kept
    UNION ALL
    SELECT 'day', strftime((ts - INTERVAL 1 HOUR) AT TIME ZONE 'Etc/GMT+5', '%Y-%m-%d'), value
    FROM kept
)
SELECT report, item, count(*) AS cells, sum(value) AS total, max(value) AS peak
FROM items GROUP BY ALL
