-- events by domain and month with every subtotal
SELECT grouping(domain, month) AS grouping_level, domain, month, count(*) AS events
FROM (SELECT domain, year || '-' || month AS month FROM latest_events)
GROUP BY CUBE (domain, month)
