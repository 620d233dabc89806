WITH misfits AS (
    SELECT DISTINCT file_name, line_no, column_name, cell
    FROM load_uploads UNPIVOT (cell FOR column_name IN (ts_text, bld_cooling, bld_fans))
    WHERE CASE column_name
        WHEN 'ts_text' THEN
            regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND try_strptime(cell, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        ELSE trim(cell, ' ') = '' OR (
            regexp_full_match(trim(cell, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(cell AS DOUBLE)))
    END IS NOT TRUE
)
SELECT file_name, column_name, 'bad_values' AS problem, count(DISTINCT line_no) AS bad_lines,
    min(line_no) AS first_line, arg_min(cell, line_no) AS example
FROM misfits GROUP BY ALL
UNION ALL
SELECT DISTINCT file_name, 'bld_lighting', 'missing_column', NULL, NULL, NULL FROM load_uploads
UNION ALL
SELECT DISTINCT file_name, 'bld_heating', 'extra_column', NULL, NULL, NULL FROM load_uploads
