WITH edges AS (
    SELECT mapping, from_id, to_id, coalesce(from_fraction, 1) AS weight
    FROM mapping_edges WHERE to_id IS NOT NULL
),
audited AS (
    SELECT scenario, value,
        unnest(['home_county_to_county', 'home_type_to_subsector',
            'home_type_to_outlook_group_draft', 'home_metric_to_end_use']) AS mapping,
        unnest([geography, subsector, subsector, metric]) AS from_id
    FROM home_loads
),
carried AS (
    SELECT mapping, from_id, sum(weight) AS weight FROM edges GROUP BY ALL
),
listed AS (
    SELECT DISTINCT mapping, from_id, 'excluded' AS otherwise FROM mapping_edges
)
SELECT mapping, scenario, if(weight IS NULL, coalesce(otherwise, 'uncovered'), 'mapped') AS outcome,
    count(*) AS row_count, coalesce(sum(value), 0) AS input_kwh,
    coalesce(sum(value * weight), 0) AS output_kwh
FROM audited
LEFT JOIN carried USING (mapping, from_id)
LEFT JOIN listed USING (mapping, from_id)
GROUP BY ALL
