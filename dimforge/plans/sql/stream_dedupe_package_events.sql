SELECT DISTINCT event_id, order_id, status, created_ms, received_at, channel FROM package_events
