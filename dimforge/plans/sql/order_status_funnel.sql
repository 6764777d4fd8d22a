WITH e AS (
  SELECT DISTINCT event_id, order_id,
    CASE lower(trim(status))
      WHEN 'created' THEN 'Created' WHEN 'picking' THEN 'Picking' WHEN 'invoiced' THEN 'Invoiced'
      WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
      WHEN 'undelivered' THEN 'UnDelivered' WHEN 'returned' THEN 'Returned' END AS st
  FROM package_events
), k AS (SELECT * FROM e WHERE st IS NOT NULL),
s(status) AS (VALUES ('Created'), ('Picking'), ('Invoiced'), ('Shipped'), ('Delivered'), ('Cancelled'), ('UnDelivered'), ('Returned'))
SELECT s.status, count(DISTINCT k.order_id) AS orders,
       count(DISTINCT k.order_id) / (SELECT count(DISTINCT order_id) FROM k) AS share
FROM s LEFT JOIN k ON k.st = s.status
GROUP BY 1
