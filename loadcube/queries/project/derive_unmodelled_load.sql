WITH records AS (SELECT DISTINCT dimension, id, state, division FROM dimension_records),
cells AS (
    SELECT * FROM outlooks UNPIVOT (value FOR metric IN (el_chill, el_vent, el_warm, el_misc))
),
rates AS (
    SELECT geography AS division, metric, value AS rate FROM cells
    WHERE dataset = 'growth_rate' AND time_year IS NULL AND subsector = 'sundry'
),
years AS (
    SELECT id AS model_year FROM records
    WHERE dimension = 'model_year' AND regexp_full_match(id, '[0-9]{4}')
),
totals AS (
    SELECT geography AS state, model_year,
        sum(value * pow(1 + coalesce(rate, 0), model_year::INT - 2018)) AS total
    FROM cells
    LEFT JOIN records s ON s.dimension = 'state' AND s.id = geography
    LEFT JOIN rates ON rates.division = s.division AND rates.metric = cells.metric, years
    WHERE dataset = 'annual_use' AND time_year = 2018 AND subsector IN ('sundry', 'unlisted')
    GROUP BY geography, model_year
),
hours AS (
    SELECT id, coalesce(bld_cooling, 0) + coalesce(bld_fans, 0) AS mwh,
        floor((epoch(ts) - epoch(TIMESTAMPTZ '2012-01-01 06:00:00+00')) / 3600)::BIGINT AS hour
    FROM year_series
),
weights AS (
    SELECT t.county, c.state, (hour % 8784 + 8784) % 8784 AS slot, sum(mwh) AS weight
    FROM hours JOIN year_lookup l USING (id)
    JOIN tracts t ON t.id = l.geography
    JOIN records c ON c.dimension = 'county' AND c.id = t.county
    GROUP BY ALL HAVING weight > 0
),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY state) AS share FROM weights)
SELECT county, state, model_year, TIMESTAMPTZ '2012-01-01 05:00:00+00' + to_hours(slot) AS ts,
    total * share * 1e12 / 3412.14163 AS kwh
FROM shares JOIN totals USING (state)
