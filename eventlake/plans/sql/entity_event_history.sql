-- every latest event of account 500000017
SELECT event_id, event_type, "timestamp", event_time, line
FROM latest_events WHERE domain = 'account' AND data_id = 500000017
