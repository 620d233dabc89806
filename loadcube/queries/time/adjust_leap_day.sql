WITH wrapped AS (
    SELECT id, electricity_pv,
        TIMESTAMPTZ '2012-01-01 05:00:00+00' + to_microseconds((
            (epoch_us(p.ts) - epoch_us(TIMESTAMPTZ '2012-01-01 05:00:00+00'))
            % 31_622_400_000_000 + 31_622_400_000_000) % 31_622_400_000_000) AS ts
    FROM solar_profiles p
)
SELECT id, ts,
    ((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2012-01-01 05:00:00+00')) // 3_600_000_000
        - if(month(ts AT TIME ZONE 'Etc/GMT+5') > 2, 24, 0))::INT AS hour_of_year,
    electricity_pv
FROM wrapped
WHERE (ts AT TIME ZONE 'Etc/GMT+5')::DATE <> DATE '2012-02-29'
