-- placed orders never successfully paid nor cancelled
WITH flow AS (
    SELECT data_id, event_type, event_time, line,
           coalesce(json_type(line, '$.data.status') = 'VARCHAR' AND line ->> '$.data.status' = 'succeeded', false) AS succeeded,
           CASE WHEN json_type(line, '$.data.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.data.total') AS DOUBLE) END AS total
    FROM latest_events
    WHERE domain = 'shop' AND data_id IS NOT NULL
      AND event_type IN ('order-placed', 'payment', 'order-cancelled', 'refund')
), first_placement AS (
    SELECT data_id, total FROM (
        SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY event_time ASC NULLS LAST, line DESC) AS rn
        FROM flow WHERE event_type = 'order-placed'
    ) WHERE rn = 1
)
SELECT f.data_id AS order_id, min(f.event_time) FILTER (WHERE f.event_type = 'order-placed') AS placed_at,
       any_value(p.total) AS total
FROM flow f JOIN first_placement p ON f.data_id = p.data_id
GROUP BY f.data_id
HAVING NOT bool_or(f.event_type = 'payment' AND f.succeeded) AND NOT bool_or(f.event_type = 'order-cancelled')
