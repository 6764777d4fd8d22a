WITH e AS (
  SELECT DISTINCT event_id, order_id, created_ms, received_at,
    CASE lower(trim(status))
      WHEN 'created' THEN 'Created' WHEN 'picking' THEN 'Picking' WHEN 'invoiced' THEN 'Invoiced'
      WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
      WHEN 'undelivered' THEN 'UnDelivered' WHEN 'returned' THEN 'Returned' END AS st
  FROM package_events
), k AS (SELECT * FROM e WHERE st IS NOT NULL)
SELECT order_id, st AS status, epoch_ms(created_ms) AS status_at, events
FROM (
  SELECT order_id, st, created_ms,
         row_number() OVER (PARTITION BY order_id ORDER BY created_ms DESC, event_id DESC) AS r,
         count(*) OVER (PARTITION BY order_id) AS events
  FROM k
) WHERE r = 1
