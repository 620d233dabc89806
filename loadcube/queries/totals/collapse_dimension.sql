SELECT geography, 'all_subsectors' AS subsector, scenario, ts, sum(value) AS value
FROM home_loads GROUP BY geography, scenario, ts
