-- failed payment attempts with amount, currency and method
SELECT event_id, data_id AS order_id,
       CASE WHEN json_type(line, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.data.amount') AS DOUBLE) END AS amount,
       CASE WHEN json_type(line, '$.data.currency') = 'VARCHAR' THEN line ->> '$.data.currency' END AS currency,
       CASE WHEN json_type(line, '$.data.method') = 'VARCHAR' THEN line ->> '$.data.method' END AS method,
       event_time
FROM latest_events
WHERE domain = 'shop' AND event_type = 'payment'
  AND json_type(line, '$.data.status') = 'VARCHAR' AND line ->> '$.data.status' = 'failed'
