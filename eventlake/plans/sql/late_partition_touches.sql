-- per raw partition day: events, those landing two or more days late, last landing
WITH d AS (
    SELECT TRY_CAST(year || '-' || month || '-' || day AS DATE) AS day, landed_at
    FROM latest_events
    WHERE regexp_full_match(year || '-' || month || '-' || day, '\d{4}-\d{2}-\d{2}')
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE landed_at >= CAST(day + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
       max(landed_at) AS last_landed_at
FROM d WHERE day IS NOT NULL GROUP BY day
