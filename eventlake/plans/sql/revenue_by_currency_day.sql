-- successful payment amounts per day and currency
SELECT CAST(event_time AS DATE) AS day,
       CASE WHEN json_type(line, '$.data.currency') = 'VARCHAR' THEN line ->> '$.data.currency' END AS currency,
       sum(CAST(json_extract(line, '$.data.amount') AS DOUBLE)) AS revenue, count(*) AS payments
FROM latest_events
WHERE domain = 'shop' AND event_type = 'payment'
  AND json_type(line, '$.data.status') = 'VARCHAR' AND line ->> '$.data.status' = 'succeeded'
  AND event_time IS NOT NULL AND json_type(line, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY 1, 2
