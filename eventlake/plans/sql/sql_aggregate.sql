-- per busy kind: events, entities, time range and events without an entity
SELECT domain, event_type, count(*) AS events, count(DISTINCT data_id) AS entities,
       min(event_time) AS first_event, max(event_time) AS last_event,
       sum(CASE WHEN data_id IS NULL THEN 1 ELSE 0 END) AS without_entity
FROM latest_events
GROUP BY domain, event_type
HAVING count(*) > 10
