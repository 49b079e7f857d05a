-- events per kind in tumbling six-hour windows of event time
SELECT domain, event_type, time_bucket(INTERVAL 6 HOUR, event_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 6 HOUR, event_time, TIMESTAMP '1970-01-01') + INTERVAL 6 HOUR AS window_end, count(*) AS events
FROM latest_events WHERE event_time IS NOT NULL
GROUP BY ALL
