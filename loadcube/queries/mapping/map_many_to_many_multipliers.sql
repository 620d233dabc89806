WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
)
SELECT e.to_id AS geography, model_year, month, day_of_week, hour,
    sum(ev_home * weight) AS ev_home, sum(ev_work * weight) AS ev_work,
    sum(ev_fast * weight) AS ev_fast
FROM charging_weeks c
JOIN edges e ON e.mapping = 'county_to_area' AND e.from_id = c.geography
GROUP BY ALL
