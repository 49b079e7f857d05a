-- payments, cancellations and refunds for orders never placed
SELECT event_id, event_type, data_id AS order_id, event_time
FROM latest_events e
WHERE domain = 'shop' AND event_type IN ('payment', 'order-cancelled', 'refund')
  AND (data_id IS NULL OR data_id NOT IN (
      SELECT data_id FROM latest_events
      WHERE domain = 'shop' AND event_type = 'order-placed' AND data_id IS NOT NULL))
