WITH wrapped AS (
    SELECT id, electricity_pv,
        TIMESTAMPTZ '2012-01-01 05:00:00+00' + to_microseconds((
            (epoch_us(p.ts) - epoch_us(TIMESTAMPTZ '2012-01-01 05:00:00+00'))
            % 31_622_400_000_000 + 31_622_400_000_000) % 31_622_400_000_000) AS ts
    FROM solar_profiles p WHERE electricity_pv IS NOT NULL
),
yields AS (
    SELECT id, month(ts AT TIME ZONE 'Etc/GMT+5') AS month, sum(electricity_pv) AS per_kw
    FROM wrapped GROUP BY ALL
),
installed AS (
    SELECT *, unnest(range(1, 13))::INT AS month FROM solar_lookup
    WHERE scaling_factor IS NOT NULL AND id IN (SELECT id FROM yields)
)
SELECT geography, model_year, i.month, sum(scaling_factor) AS kw,
    sum(scaling_factor * coalesce(per_kw, 0)) AS kwh,
    if(kw > 0, kwh / (kw * 24 * day(last_day(make_date(2012, i.month, 1)))), NULL)
        AS capacity_factor
FROM installed i LEFT JOIN yields USING (id, month)
GROUP BY geography, model_year, i.month
