-- minutes from a ticket's first opening to its last closing, against the reported value
WITH t AS (
    SELECT data_id AS ticket_id,
           min(event_time) FILTER (WHERE event_type = 'ticket-opened') AS opened_at,
           max(event_time) FILTER (WHERE event_type = 'ticket-closed') AS closed_at,
           arg_max_null(CASE WHEN json_type(line, '$.data.minutes_open') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.data.minutes_open') AS BIGINT) END,
                   (event_time, line)) FILTER (WHERE event_type = 'ticket-closed') AS reported_minutes
    FROM latest_events
    WHERE domain = 'support' AND data_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY data_id
)
SELECT ticket_id, opened_at, closed_at,
       CAST(floor(epoch_us(closed_at - opened_at) / 60000000.0) AS BIGINT) AS minutes,
       reported_minutes,
       coalesce(reported_minutes IS NOT NULL AND reported_minutes <> CAST(floor(epoch_us(closed_at - opened_at) / 60000000.0) AS BIGINT), false) AS disagree
FROM t WHERE opened_at IS NOT NULL AND closed_at IS NOT NULL
