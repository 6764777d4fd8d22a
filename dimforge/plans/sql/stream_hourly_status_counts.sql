WITH e AS (
  SELECT DISTINCT event_id, order_id, created_ms, received_at,
    CASE lower(trim(status))
      WHEN 'created' THEN 'Created' WHEN 'picking' THEN 'Picking' WHEN 'invoiced' THEN 'Invoiced'
      WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
      WHEN 'undelivered' THEN 'UnDelivered' WHEN 'returned' THEN 'Returned' END AS st
  FROM package_events
), k AS (SELECT * FROM e WHERE st IS NOT NULL)
SELECT date_trunc('hour', make_timestamp(created_ms * 1000)) AS window_start, st AS status, count(DISTINCT event_id) AS events
FROM k
WHERE epoch_ms(received_at) - created_ms <= 48 * 3600000
GROUP BY 1, 2
