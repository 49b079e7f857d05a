-- account events within an hour of the snapshot's last change
SELECT a.account_id, e.event_id, e.event_type, e.event_time, a.updated_at
FROM account_state a
JOIN latest_events e
  ON e.domain = 'account' AND e.data_id = a.account_id
 AND e.event_time BETWEEN a.updated_at - INTERVAL 1 HOUR AND a.updated_at + INTERVAL 1 HOUR
