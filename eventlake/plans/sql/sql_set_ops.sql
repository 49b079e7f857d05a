-- account ids in events, in the snapshot, or both
SELECT 'both' AS side, account_id FROM (
    SELECT data_id AS account_id FROM latest_events WHERE domain = 'account' AND data_id IS NOT NULL
    INTERSECT SELECT account_id FROM account_state)
UNION ALL
SELECT 'events_only', account_id FROM (
    SELECT data_id AS account_id FROM latest_events WHERE domain = 'account' AND data_id IS NOT NULL
    EXCEPT SELECT account_id FROM account_state)
UNION ALL
SELECT 'snapshot_only', account_id FROM (
    SELECT account_id FROM account_state
    EXCEPT SELECT data_id FROM latest_events WHERE domain = 'account' AND data_id IS NOT NULL)
