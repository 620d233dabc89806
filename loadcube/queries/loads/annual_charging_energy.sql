WITH calendar AS (
    SELECT month(date) AS month, isodow(date) - 1 AS weekday, count(*) AS days
    FROM range(DATE '2012-01-01', DATE '2013-01-01', INTERVAL 1 DAY) d(date) GROUP BY ALL
),
slots AS (
    SELECT geography, model_year, month, day_of_week, hour,
        if(hour = 0, (day_of_week + 6) % 7, day_of_week) AS weekday,
        sum(coalesce(ev_home, 0)) AS at_home, sum(coalesce(ev_work, 0)) AS at_work,
        sum(coalesce(ev_fast, 0)) AS fast
    FROM charging_weeks WHERE day_of_week BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23 GROUP BY ALL
)
SELECT geography, model_year, sum(at_home * days) AS home_kwh, sum(at_work * days) AS work_kwh,
    sum(fast * days) AS fast_kwh, max(at_home + at_work + fast) AS peak_kwh
FROM slots JOIN calendar USING (month, weekday) GROUP BY ALL
