-- landing rows that cannot enter the raw zone, with the reason
SELECT file_name, line_no,
       CASE WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'corrupt' ELSE 'no_event_id' END AS reason, line
FROM parsed
WHERE doc_type IS DISTINCT FROM 'OBJECT' OR json_type(line, '$.event_id') IS DISTINCT FROM 'VARCHAR'
