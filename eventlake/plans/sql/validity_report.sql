-- landing lines and events breaking format, registry and allowed-value rules
WITH landing AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE doc_type IS DISTINCT FROM 'OBJECT') AS corrupt,
           count(*) FILTER (WHERE doc_type = 'OBJECT'
                            AND (CASE WHEN doc_type = 'OBJECT' THEN json_type(line, '$.event_id') END) IS DISTINCT FROM 'VARCHAR') AS no_id
    FROM parsed
), ev AS (
    SELECT e.*, k.kind_id FROM latest_events e JOIN event_kinds k ON e.domain = k.domain AND e.event_type = k.event_type
), rules AS (
    SELECT DISTINCT kind_id, field, field_type, allowed_values FROM kind_fields
), vals AS (
    SELECT r.kind_id, r.field, r.field_type, r.allowed_values,
           json_type(ev.line, '$.data."' || r.field || '"') AS t,
           ev.line ->> ('$.data."' || r.field || '"') AS v
    FROM rules r JOIN ev ON ev.kind_id = r.kind_id
)
SELECT 'corrupt_line' AS rule, n AS rows_checked, corrupt AS rows_failed FROM landing
UNION ALL SELECT 'no_event_id', n, no_id FROM landing
UNION ALL SELECT 'event_id_format', count(*), count(*) FILTER (WHERE NOT regexp_full_match(event_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) FROM latest_events
UNION ALL SELECT 'timestamp_parse', count(*), count(*) FILTER (WHERE event_time IS NULL) FROM latest_events
UNION ALL SELECT 'unknown_kind', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM event_kinds k WHERE k.active AND k.domain = e.domain AND k.event_type = e.event_type)) FROM latest_events e
UNION ALL
SELECT r.kind_id || ':' || r.field, count(v.t) FILTER (WHERE v.t = 'VARCHAR'),
       count(v.t) FILTER (WHERE v.t = 'VARCHAR' AND NOT list_contains(r.allowed_values, v.v))
FROM rules r LEFT JOIN vals v ON v.kind_id = r.kind_id AND v.field = r.field
WHERE r.allowed_values IS NOT NULL GROUP BY r.kind_id, r.field
UNION ALL
SELECT r.kind_id || ':' || r.field || ':type', count(v.t) FILTER (WHERE v.t <> 'NULL'),
       count(v.t) FILTER (WHERE v.t <> 'NULL' AND NOT (
           (r.field_type = 'bigint' AND v.t IN ('BIGINT', 'UBIGINT'))
        OR (r.field_type = 'double' AND v.t IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        OR (r.field_type = 'boolean' AND v.t = 'BOOLEAN')))
FROM rules r LEFT JOIN vals v ON v.kind_id = r.kind_id AND v.field = r.field
WHERE r.field_type IN ('bigint', 'double', 'boolean') GROUP BY r.kind_id, r.field
