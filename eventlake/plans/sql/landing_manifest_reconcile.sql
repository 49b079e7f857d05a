-- announced landing files against loaded ones
WITH announced AS (SELECT DISTINCT file_name, declared_lines FROM landing_files),
loaded AS (SELECT file_name, count(DISTINCT line_no) AS loaded_lines FROM landing_lines GROUP BY file_name)
SELECT coalesce(a.file_name, l.file_name) AS file_name, a.declared_lines,
       coalesce(l.loaded_lines, 0) AS loaded_lines,
       CASE WHEN a.file_name IS NULL THEN 'not_announced'
            WHEN coalesce(l.loaded_lines, 0) = 0 THEN 'not_loaded'
            WHEN l.loaded_lines < a.declared_lines THEN 'partial'
            WHEN l.loaded_lines > a.declared_lines THEN 'extra_lines'
            ELSE 'complete' END AS status
FROM announced a FULL OUTER JOIN loaded l ON a.file_name = l.file_name
