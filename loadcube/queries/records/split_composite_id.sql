WITH counted AS (
    SELECT *, string_split(subsector, '+') AS pieces, unnest([1, 2, 3, 4, 5]) AS place
    FROM charging_weeks
)
SELECT ['household', 'income', 'setting', 'body', 'range'][place] AS component,
    if(len(pieces) = 5, pieces[place], NULL) AS component_id, model_year, count(*) AS row_count,
    sum(ev_home) AS ev_home, sum(ev_work) AS ev_work, sum(ev_fast) AS ev_fast
FROM counted GROUP BY ALL
