WITH series_cells AS (
    SELECT * FROM load_series
    UNPIVOT INCLUDE NULLS (value FOR metric IN (bld_cooling, bld_fans, bld_heating))
),
kept AS (
    SELECT * FROM load_lookup
    WHERE geography IN (SELECT id FROM tracts WHERE county IN ('03902', '03904', '04902', '04904'))
)
SELECT 'lookup' AS kind, id, geography, sector, subsector FROM kept
UNION ALL BY NAME
SELECT 'series' AS kind, id, ts, metric, value FROM series_cells
WHERE id IN (SELECT id FROM kept)
    AND ts <= TIMESTAMPTZ '2012-11-01 00:00:00-05'
    AND metric IN (
        SELECT id FROM dimension_records
        WHERE dimension = 'building_metric' AND fuel_id = 'electricity')
