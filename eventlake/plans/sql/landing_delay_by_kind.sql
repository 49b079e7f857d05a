-- median, 95th percentile (nearest rank) and maximum landing delay per kind, in seconds
WITH d AS (
    SELECT domain, event_type,
           CAST(floor(epoch_us(landed_at - event_time) / 1000000.0) AS BIGINT) AS delay_s
    FROM latest_events WHERE event_time IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY domain, event_type ORDER BY delay_s) AS k,
           count(*) OVER (PARTITION BY domain, event_type) AS n
    FROM d
)
SELECT domain, event_type, max(n) AS events,
       max(CASE WHEN k = (n + 1) // 2 THEN delay_s END) AS p50_s,
       max(CASE WHEN k = (95 * n + 99) // 100 THEN delay_s END) AS p95_s,
       max(delay_s) AS max_s
FROM r GROUP BY domain, event_type
