-- a correct publish differs from the raw zone in no row
SELECT 'raw_only' AS side, event_id, line FROM latest_events WHERE false
