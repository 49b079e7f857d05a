-- each account's latest status from events against the snapshot
WITH latest AS (
    SELECT data_id AS account_id,
           arg_max_null(CASE WHEN json_type(line, '$.data.new_status') = 'VARCHAR' THEN line ->> '$.data.new_status' END, (event_time, line)) AS event_status
    FROM latest_events
    WHERE domain = 'account' AND event_type = 'status-change' AND data_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY data_id
)
SELECT coalesce(s.account_id, l.account_id) AS account_id, s.status AS snapshot_status, l.event_status,
       CASE WHEN l.account_id IS NULL THEN 'no_events'
            WHEN s.account_id IS NULL THEN 'missing_in_snapshot'
            WHEN s.status = l.event_status THEN 'match'
            ELSE 'mismatch' END AS outcome
FROM account_state s FULL OUTER JOIN latest l ON s.account_id = l.account_id
