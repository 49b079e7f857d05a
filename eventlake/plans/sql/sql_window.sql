-- daily counts per kind with the previous day, a 7-day moving sum and the day's rank
SELECT domain, event_type, day, events,
       lag(events) OVER (PARTITION BY domain, event_type ORDER BY day) AS previous_events,
       sum(events) OVER (PARTITION BY domain, event_type ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS events_7d,
       rank() OVER (PARTITION BY day ORDER BY events DESC) AS rank_in_day
FROM (SELECT domain, event_type, CAST(event_time AS DATE) AS day, count(*) AS events
      FROM latest_events WHERE event_time IS NOT NULL AND domain IS NOT NULL AND event_type IS NOT NULL
      GROUP BY ALL)
