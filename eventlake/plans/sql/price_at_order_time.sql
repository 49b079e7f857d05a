-- the catalog price in effect when each item's order was placed
WITH o AS (
    SELECT event_id, event_time, json_extract(line, '$.data.items') AS items
    FROM latest_events
    WHERE domain = 'shop' AND event_type = 'order-placed' AND json_type(line, '$.data.items') = 'ARRAY'
      AND event_time IS NOT NULL
), e AS (
    SELECT event_id, event_time, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i, items FROM o
), items AS (
    SELECT event_id, CAST(i + 1 AS INTEGER) AS position, event_time,
           CASE WHEN json_type(items, '$[' || i || '].sku') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(items, '$[' || i || '].sku') AS BIGINT) END AS sku,
           CASE WHEN json_type(items, '$[' || i || '].unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(items, '$[' || i || '].unit_price') AS DOUBLE) END AS unit_price
    FROM e
), prices AS (
    SELECT data_id AS sku, event_time AS price_time, line, CAST(json_extract(line, '$.data.new_price') AS DOUBLE) AS catalog_price
    FROM latest_events
    WHERE domain = 'catalog' AND event_type = 'price-change' AND data_id IS NOT NULL AND event_time IS NOT NULL
      AND json_type(line, '$.data.new_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT i.event_id, i.position, i.sku, any_value(i.unit_price) AS unit_price,
       arg_max_null(p.catalog_price, (p.price_time, p.line)) AS catalog_price,
       max(p.price_time) AS price_time
FROM items i LEFT JOIN prices p ON p.sku = i.sku AND p.price_time <= i.event_time
WHERE i.sku IS NOT NULL
GROUP BY i.event_id, i.position, i.sku
