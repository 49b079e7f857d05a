-- each account's status as validity intervals from status-change events
WITH c AS (
    SELECT event_id, data_id AS account_id,
           CASE WHEN json_type(line, '$.data.new_status') = 'VARCHAR' THEN line ->> '$.data.new_status' END AS status,
           CASE WHEN json_type(line, '$.data.old_status') = 'VARCHAR' THEN line ->> '$.data.old_status' END AS reported_old_status,
           event_time AS valid_from, line
    FROM latest_events
    WHERE domain = 'account' AND event_type = 'status-change' AND data_id IS NOT NULL AND event_time IS NOT NULL
), h AS (
    SELECT *, lead(valid_from) OVER w AS valid_to, lag(status) OVER w AS previous_status
    FROM c WINDOW w AS (PARTITION BY account_id ORDER BY valid_from, line)
)
SELECT event_id, account_id, status, valid_from, valid_to, previous_status, reported_old_status,
       coalesce(previous_status IS NOT NULL AND reported_old_status IS NOT NULL AND previous_status <> reported_old_status, false) AS chain_break
FROM h
