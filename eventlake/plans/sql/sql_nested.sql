-- item counts of placed orders from the JSON payload
SELECT event_id, len(items) AS items, items[1].sku AS first_sku,
       list_sum(list_transform(items, lambda i: coalesce(i.qty, 0))) AS units
FROM (SELECT event_id,
             TRY_CAST(json_extract(line, '$.data.items') AS STRUCT(sku BIGINT, qty BIGINT, unit_price DOUBLE)[]) AS items
      FROM latest_events WHERE domain = 'shop' AND event_type = 'order-placed')
WHERE items IS NOT NULL
