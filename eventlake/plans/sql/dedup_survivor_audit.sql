-- for each event with competing versions: candidates, kept line and why it won
WITH texts AS (SELECT DISTINCT event_id, "timestamp", line FROM valid_lines),
per_event AS (
    SELECT t.event_id, count(*) AS candidates, any_value(l.line) AS kept_line, any_value(l."timestamp") AS kept_ts,
           count(*) FILTER (WHERE t."timestamp" = l."timestamp" AND t.line <> l.line) AS ties
    FROM texts t JOIN latest_events l USING (event_id)
    GROUP BY t.event_id
)
SELECT event_id, candidates, kept_line,
       CASE WHEN kept_ts IS NULL THEN 'all_null_time' WHEN ties > 0 THEN 'tie_on_time' ELSE 'later_time' END AS reason
FROM per_event WHERE candidates >= 2
