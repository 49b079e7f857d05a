-- most recent stock level per product and warehouse
SELECT sku, warehouse, qty, as_of, event_id FROM (
    SELECT data_id AS sku,
           CASE WHEN json_type(line, '$.data.warehouse') = 'VARCHAR' THEN line ->> '$.data.warehouse' END AS warehouse,
           CASE WHEN json_type(line, '$.data.qty') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.data.qty') AS BIGINT) END AS qty,
           event_time AS as_of, event_id,
           row_number() OVER (PARTITION BY data_id, CASE WHEN json_type(line, '$.data.warehouse') = 'VARCHAR' THEN line ->> '$.data.warehouse' END
                              ORDER BY event_time DESC, line DESC) AS rn
    FROM latest_events
    WHERE domain = 'catalog' AND event_type = 'stock-level' AND data_id IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1
