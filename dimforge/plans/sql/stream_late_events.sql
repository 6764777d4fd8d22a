SELECT DISTINCT event_id, order_id, status, channel, make_timestamp(created_ms * 1000) AS created_at, received_at,
       (epoch_ms(received_at) - created_ms) / 3600000.0 AS delay_hours
FROM package_events
WHERE epoch_ms(received_at) - created_ms > 48 * 3600000
