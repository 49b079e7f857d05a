-- the raw zone's year/month/day partitions with rows and kinds
SELECT year, month, day, count(*) AS rows,
       count(DISTINCT (coalesce(domain, '<null>'), coalesce(event_type, '<null>'), domain IS NULL, event_type IS NULL)) AS kinds
FROM latest_events GROUP BY year, month, day
