-- uniqueness of event_id over valid landing lines and over the latest events
SELECT 'landing' AS stage, count(*) AS rows_checked, count(DISTINCT event_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT event_id FROM valid_lines GROUP BY event_id HAVING count(*) > 1)) AS duplicated_keys,
       count(*) = count(DISTINCT event_id) AS passed
FROM valid_lines
UNION ALL
SELECT 'raw', count(*), count(DISTINCT event_id),
       (SELECT count(*) FROM (SELECT event_id FROM latest_events GROUP BY event_id HAVING count(*) > 1)),
       count(*) = count(DISTINCT event_id)
FROM latest_events
