-- each order's placement, payments, cancellation and refunds in one row
WITH flow AS (
    SELECT data_id, event_type, event_time, line,
           CASE WHEN json_type(line, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.data.amount') AS DOUBLE) END AS amount,
           json_type(line, '$.data.status') = 'VARCHAR' AND line ->> '$.data.status' = 'succeeded' AS succeeded,
           CASE WHEN json_type(line, '$.data.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.data.total') AS DOUBLE) END AS total,
           CASE WHEN json_type(line, '$.data.account_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.data.account_id') AS BIGINT) END AS account_id
    FROM latest_events
    WHERE domain = 'shop' AND data_id IS NOT NULL
      AND event_type IN ('order-placed', 'payment', 'order-cancelled', 'refund')
), first_placement AS (
    SELECT data_id, total, account_id FROM (
        SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY event_time ASC NULLS LAST, line DESC) AS rn
        FROM flow WHERE event_type = 'order-placed'
    ) WHERE rn = 1
)
SELECT f.data_id AS order_id, any_value(p.account_id) AS account_id,
       min(f.event_time) FILTER (WHERE f.event_type = 'order-placed') AS placed_at,
       any_value(p.total) AS total,
       sum(f.amount) FILTER (WHERE f.event_type = 'payment' AND f.succeeded) AS paid_amount,
       count(*) FILTER (WHERE f.event_type = 'payment') AS payments,
       bool_or(f.event_type = 'order-cancelled') AS cancelled,
       sum(f.amount) FILTER (WHERE f.event_type = 'refund') AS refunded_amount
FROM flow f LEFT JOIN first_placement p ON f.data_id = p.data_id
GROUP BY f.data_id
