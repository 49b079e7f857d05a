-- latest events per kind in tumbling one-hour windows of event time
SELECT domain, event_type, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS events
FROM latest_events WHERE event_time IS NOT NULL
GROUP BY ALL
