-- accounts with at least three failed logins in ten-minute windows sliding by five minutes
WITH failed AS (
    SELECT data_id, event_time,
           time_bucket(INTERVAL 5 MINUTE, event_time, TIMESTAMP '1970-01-01') AS w1
    FROM latest_events
    WHERE domain = 'account' AND event_type = 'login'
      AND json_type(line, '$.data.success') = 'BOOLEAN' AND NOT CAST(json_extract(line, '$.data.success') AS BOOLEAN)
      AND data_id IS NOT NULL AND event_time IS NOT NULL
), windows AS (
    SELECT data_id, w1 AS window_start FROM failed
    UNION ALL SELECT data_id, w1 - INTERVAL 5 MINUTE FROM failed
)
SELECT data_id AS account_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS failures
FROM windows GROUP BY ALL HAVING count(*) >= 3
