-- distinct accounts with a successful login, and such logins, per day
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT data_id) AS active_accounts, count(*) AS logins
FROM latest_events
WHERE domain = 'account' AND event_type = 'login'
  AND json_type(line, '$.data.success') = 'BOOLEAN' AND CAST(json_extract(line, '$.data.success') AS BOOLEAN)
  AND data_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1
