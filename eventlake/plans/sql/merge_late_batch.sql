-- the raw zone after merging the late batch: the latest version of every event
SELECT event_id, "timestamp", domain, event_type, data_id, line, year, month, day FROM latest_events
