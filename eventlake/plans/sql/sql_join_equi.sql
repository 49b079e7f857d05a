-- snapshot accounts with their account-domain activity
SELECT a.account_id, a.plan, a.country, count(e.event_id) AS events, count(DISTINCT e.event_type) AS kinds
FROM account_state a
LEFT JOIN latest_events e ON e.domain = 'account' AND e.data_id = a.account_id
GROUP BY a.account_id, a.plan, a.country
