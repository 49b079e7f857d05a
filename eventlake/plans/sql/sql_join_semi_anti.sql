-- accounts with account events but never a login
SELECT a.account_id, a.status
FROM account_state a
WHERE EXISTS (SELECT 1 FROM latest_events e WHERE e.domain = 'account' AND e.data_id = a.account_id)
  AND NOT EXISTS (SELECT 1 FROM latest_events e
                  WHERE e.domain = 'account' AND e.event_type = 'login' AND e.data_id = a.account_id)
