SELECT DISTINCT event_id, order_id, status, created_ms, channel
FROM package_events
WHERE order_id NOT IN (SELECT id FROM order_docs WHERE id IS NOT NULL)
