WITH e AS (
  SELECT DISTINCT event_id, order_id, created_ms,
    CASE lower(trim(status))
      WHEN 'created' THEN 'Created' WHEN 'picking' THEN 'Picking' WHEN 'invoiced' THEN 'Invoiced'
      WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
      WHEN 'undelivered' THEN 'UnDelivered' WHEN 'returned' THEN 'Returned' END AS st
  FROM package_events
), k AS (SELECT * FROM e WHERE st IS NOT NULL),
p AS (
  SELECT lag(st) OVER w AS from_status, st AS to_status,
         (created_ms - lag(created_ms) OVER w) / 3600000.0 AS hours
  FROM k WINDOW w AS (PARTITION BY order_id ORDER BY created_ms, event_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM p WHERE from_status IS NOT NULL GROUP BY 1, 2
