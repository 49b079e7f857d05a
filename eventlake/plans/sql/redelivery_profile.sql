-- per kind: events, redelivered events, exact copies, changed versions, late winners
WITH per_event AS (
    SELECT event_id, count(*) AS lines, count(DISTINCT line) AS texts,
           count(DISTINCT "timestamp") + max(CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END) AS times,
           arg_min(line, (landed_at, file_name, line_no)) AS first_line
    FROM valid_lines GROUP BY event_id
)
SELECT l.domain, l.event_type, count(*) AS events,
       count(*) FILTER (WHERE p.lines > 1) AS redelivered,
       sum(p.lines - p.texts) AS exact_copies,
       count(*) FILTER (WHERE p.times >= 2) AS versions_changed,
       count(*) FILTER (WHERE l.line <> p.first_line) AS kept_not_first
FROM per_event p JOIN latest_events l USING (event_id)
GROUP BY l.domain, l.event_type
