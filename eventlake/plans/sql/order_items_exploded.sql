-- one row per item of each placed order
WITH o AS (
    SELECT event_id, data_id AS order_id, json_extract(line, '$.data.items') AS items
    FROM latest_events
    WHERE domain = 'shop' AND event_type = 'order-placed' AND json_type(line, '$.data.items') = 'ARRAY'
), e AS (
    SELECT event_id, order_id, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i, items FROM o
), v AS (
    SELECT event_id, order_id, CAST(i + 1 AS INTEGER) AS position, json_extract(items, '$[' || i || ']') AS item FROM e
), t AS (
    SELECT event_id, position, order_id,
           CASE WHEN json_type(item, '$.sku') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(item, '$.sku') AS BIGINT) END AS sku,
           CASE WHEN json_type(item, '$.qty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(item, '$.qty') AS BIGINT) END AS qty,
           CASE WHEN json_type(item, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.unit_price') AS DOUBLE) END AS unit_price
    FROM v
)
SELECT *, qty * unit_price AS line_amount FROM t
