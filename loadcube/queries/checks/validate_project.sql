WITH records AS (
    SELECT dimension, id, sector FROM dimension_records UNION SELECT 'tract', id, NULL FROM tracts
),
datasets(dataset, places, types) AS (
    VALUES ('buildings', 'tract', 'building_type'), ('solar', 'tract', 'panel'),
        ('homes', 'home_county', 'home_type'), ('charging', 'county', 'ev_bin'),
        ('annual_use', 'state', 'outlook_type'), ('growth_rate', 'division', 'outlook_type')
),
stored AS (
    SELECT 'buildings' AS dataset, geography, subsector FROM load_lookup
    UNION ALL SELECT 'solar', geography, subsector FROM solar_lookup
    UNION ALL SELECT 'homes', geography, subsector FROM home_loads
    UNION ALL SELECT 'charging', geography, subsector FROM charging_weeks
    UNION ALL SELECT dataset, geography, subsector FROM outlooks
    WHERE dataset IN ('annual_use', 'growth_rate')
),
pairs AS (
    SELECT dataset, g.id AS geography, s.id AS subsector, s.sector
    FROM datasets JOIN records g ON g.dimension = places JOIN records s ON s.dimension = types
),
series AS (
    SELECT 'buildings' AS dataset, count(*) = 168 AND count(DISTINCT ts) FILTER (
        epoch_us(ts) % 3600000000 = 0
        AND ts BETWEEN '2012-10-29 06:00:00+00' AND '2012-11-05 05:00:00+00') = 168 AS complete
    FROM load_series GROUP BY id
    UNION ALL
    SELECT 'solar', count(*) = 8784 AND count(DISTINCT ts) FILTER (
        epoch_us(ts) % 3600000000 = 0
        AND ts BETWEEN '2012-01-01 00:00:00+00' AND '2012-12-31 23:00:00+00') = 8784
    FROM solar_profiles GROUP BY id
    UNION ALL
    SELECT 'homes', count(*) = 168 AND epoch(max(ts)) - epoch(min(ts)) = 167 * 3600
        AND count(DISTINCT ts) FILTER (epoch_us(ts) % 3600000000 = 0) = 168
    FROM home_loads GROUP BY sample_id, scenario, metric
    UNION ALL
    SELECT 'charging', count(*) = 2016 AND count(DISTINCT (month, day_of_week, hour)) FILTER (
        month BETWEEN 1 AND 12 AND day_of_week BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23) = 2016
    FROM charging_weeks GROUP BY geography, subsector, model_year
    UNION ALL
    SELECT dataset, if(dataset = 'growth_rate', count(*) = 1 AND count(time_year) = 0,
        count(*) = 38 AND count(DISTINCT time_year) FILTER (time_year BETWEEN 2013 AND 2050) = 38)
    FROM outlooks WHERE dataset IN ('annual_use', 'growth_rate')
    GROUP BY dataset, geography, subsector
),
reached AS (
    SELECT dataset, county FROM stored JOIN tracts ON id = geography
    WHERE dataset IN ('buildings', 'solar')
    UNION SELECT dataset, to_id FROM stored JOIN mapping_edges ON from_id = geography
    WHERE dataset = 'homes' AND mapping = 'home_county_to_county'
    UNION SELECT dataset, geography FROM stored WHERE dataset = 'charging'
),
offences AS (
    SELECT dataset, 'unknown_record' AS check_name
    FROM stored ANTI JOIN pairs USING (dataset, geography, subsector)
    UNION ALL
    SELECT dataset, 'missing_association'
    FROM pairs p ANTI JOIN stored USING (dataset, geography, subsector)
    WHERE dataset != 'buildings' OR NOT EXISTS (
        SELECT 1 FROM declared_gaps d
        WHERE d.metric IS NULL AND (d.geography IS NULL OR d.geography = p.geography)
            AND (d.subsector IS NULL OR d.subsector = p.subsector)
            AND (d.sector IS NULL OR d.sector = p.sector))
    UNION ALL
    SELECT dataset, 'bad_time' FROM series WHERE NOT complete
    UNION ALL
    SELECT dataset, 'missing_county' FROM (
        SELECT dataset, id FROM datasets, records WHERE dimension = 'county' EXCEPT FROM reached)
),
checks AS (
    SELECT dataset, check_name FROM datasets,
        unnest(['unknown_record', 'missing_association', 'bad_time', 'missing_county']) c(check_name)
    WHERE check_name != 'missing_county' OR types != 'outlook_type'
)
SELECT checks.*, count(offences.dataset) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN offences USING (dataset, check_name) GROUP BY checks.dataset, checks.check_name
