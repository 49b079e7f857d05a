-- events missing a required envelope or payload field, per registered kind and field
WITH ev AS (
    SELECT e.*, k.kind_id FROM latest_events e LEFT JOIN event_kinds k ON e.domain = k.domain AND e.event_type = k.event_type
), env AS (
    SELECT kind_id, f.field,
           count(*) AS rows_checked,
           count(*) FILTER (WHERE coalesce(json_type(line, '$.' || f.field), 'NULL') = 'NULL') AS rows_failed
    FROM ev, (VALUES ('timestamp'), ('domain'), ('event_type')) f(field)
    GROUP BY kind_id, f.field
), env_all AS (
    SELECT k.kind_id, f.field, coalesce(env.rows_checked, 0) AS rows_checked, coalesce(env.rows_failed, 0) AS rows_failed
    FROM (SELECT kind_id FROM event_kinds UNION ALL SELECT NULL) k
    CROSS JOIN (VALUES ('timestamp'), ('domain'), ('event_type')) f(field)
    LEFT JOIN env ON env.kind_id IS NOT DISTINCT FROM k.kind_id AND env.field = f.field
), req AS (SELECT DISTINCT kind_id, field FROM kind_fields WHERE required),
payload AS (
    SELECT r.kind_id, r.field, count(ev.kind_id) AS rows_checked,
           count(ev.kind_id) FILTER (WHERE CASE WHEN r.field = 'id' THEN ev.data_id IS NULL
                                           ELSE coalesce(json_type(ev.line, '$.data."' || r.field || '"'), 'NULL') = 'NULL' END) AS rows_failed
    FROM req r LEFT JOIN ev ON ev.kind_id = r.kind_id
    GROUP BY r.kind_id, r.field
)
SELECT CAST(kind_id AS INTEGER) AS kind_id, field, rows_checked, rows_failed FROM env_all
UNION ALL
SELECT CAST(kind_id AS INTEGER), field, rows_checked, rows_failed FROM payload
