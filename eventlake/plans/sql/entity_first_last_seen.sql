-- each entity's event count, first and last event time and number of kinds
SELECT domain, data_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT event_type) AS kinds
FROM latest_events WHERE data_id IS NOT NULL
GROUP BY domain, data_id
