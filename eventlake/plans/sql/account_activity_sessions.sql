-- account events grouped into sessions split by gaps of more than 30 minutes
WITH ev AS (
    SELECT data_id AS account_id, event_time, event_type,
           CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM latest_events
    WHERE domain = 'account' AND data_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY data_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS s
    FROM ev
)
SELECT account_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT event_type) AS kinds
FROM numbered GROUP BY account_id, s
