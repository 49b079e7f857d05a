-- the 20 busiest kind-days
SELECT domain, event_type, CAST(event_time AS DATE) AS day, count(*) AS events
FROM latest_events WHERE event_time IS NOT NULL
GROUP BY ALL
ORDER BY events DESC, day, domain, event_type
LIMIT 20
