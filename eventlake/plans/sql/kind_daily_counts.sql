-- events of each kind per calendar day, after keeping the latest version of each event
SELECT domain, event_type, year, month, day, count(*) AS events
FROM latest_events
GROUP BY ALL
