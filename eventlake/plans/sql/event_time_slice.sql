-- latest events with 2024-04-10 12:00 <= event time < 2024-04-20 12:00
SELECT event_id, "timestamp", event_time, domain, event_type, data_id, line
FROM latest_events
WHERE event_time >= TIMESTAMP '2024-04-10 12:00:00' AND event_time < TIMESTAMP '2024-04-20 12:00:00'
