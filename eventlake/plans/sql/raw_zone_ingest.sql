-- the raw zone: the latest version of every event with its calendar parts
SELECT event_id, "timestamp", domain, event_type, data_id, line, year, month, day FROM latest_events
