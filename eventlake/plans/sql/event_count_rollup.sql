-- events by domain, kind and month with subtotals per domain and a grand total
SELECT CASE grouping(domain, event_type, month) WHEN 0 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS level,
       domain, event_type, month, count(*) AS events
FROM (SELECT domain, event_type, year || '-' || month AS month FROM latest_events)
GROUP BY GROUPING SETS ((domain, event_type, month), (domain, month), (domain), ())
