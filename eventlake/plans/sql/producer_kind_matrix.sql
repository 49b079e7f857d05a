-- valid lines and distinct events per producer and kind
SELECT split_part(file_name, '/', 3) AS producer, domain, event_type,
       count(*) AS lines, count(DISTINCT event_id) AS distinct_events
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM valid_lines)
GROUP BY ALL
