-- per snapshot account: logins, orders, tickets, invoices and when last seen
WITH acts AS (
    SELECT data_id AS account_id, 'logins' AS what, event_time FROM latest_events
    WHERE domain = 'account' AND event_type = 'login'
    UNION ALL
    SELECT CASE WHEN json_type(line, '$.data.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.data.account_id') AS BIGINT) END,
           CASE domain WHEN 'shop' THEN 'orders' WHEN 'support' THEN 'tickets' ELSE 'invoices' END, event_time
    FROM latest_events
    WHERE (domain = 'shop' AND event_type = 'order-placed') OR (domain = 'support' AND event_type = 'ticket-opened')
       OR (domain = 'billing' AND event_type = 'invoice.issued')
)
SELECT a.account_id, a.status,
       count(x.what) FILTER (WHERE x.what = 'logins') AS logins,
       count(x.what) FILTER (WHERE x.what = 'orders') AS orders,
       count(x.what) FILTER (WHERE x.what = 'tickets') AS tickets,
       count(x.what) FILTER (WHERE x.what = 'invoices') AS invoices,
       max(x.event_time) AS last_seen
FROM account_state a LEFT JOIN acts x ON x.account_id = a.account_id
GROUP BY a.account_id, a.status
