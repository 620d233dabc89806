WITH records AS (
    SELECT DISTINCT * FROM dimension_records
),
clocks AS (
    SELECT DISTINCT id, time_zone FROM dimension_records
    WHERE dimension = 'county' AND time_zone IN (SELECT name FROM pg_timezone_names())
),
pairs AS (
    SELECT * FROM load_series JOIN load_lookup USING (id)
),
hourly AS (
    SELECT t.county AS geography, p.ts - INTERVAL 1 HOUR AS ts, sum(bld_cooling) AS bld_cooling,
        sum(bld_fans) AS bld_fans, sum(bld_heating) AS bld_heating
    FROM pairs p
    JOIN tracts t ON t.id = p.geography AND t.county IS NOT NULL
    GROUP BY ALL
)
SELECT geography, ts, k.time_zone, ts AT TIME ZONE z.time_zone AS local_time,
    ((epoch(local_time) - epoch(ts)) / 60)::INT AS offset_minutes,
    bld_cooling, bld_fans, bld_heating
FROM hourly h
LEFT JOIN records k ON k.dimension = 'county' AND k.id = h.geography
LEFT JOIN clocks z ON z.id = h.geography
