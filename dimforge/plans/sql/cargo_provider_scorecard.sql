WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1), e AS (
  SELECT DISTINCT event_id, order_id, created_ms,
    CASE lower(trim(status))
      WHEN 'created' THEN 'Created' WHEN 'picking' THEN 'Picking' WHEN 'invoiced' THEN 'Invoiced'
      WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
      WHEN 'undelivered' THEN 'UnDelivered' WHEN 'returned' THEN 'Returned' END AS st
  FROM package_events
), k AS (SELECT * FROM e WHERE st IS NOT NULL),
f AS (
  SELECT order_id,
         min(created_ms) FILTER (WHERE st = 'Shipped') AS shipped_ms,
         min(created_ms) FILTER (WHERE st = 'Delivered') AS delivered_ms,
         bool_or(st = 'Returned') AS returned,
         bool_or(st = 'UnDelivered') AS undelivered
  FROM k GROUP BY 1
)
SELECT lower(trim(c.cargoProviderName)) AS provider,
       count(*) AS orders,
       count(f.shipped_ms) AS shipped,
       count(f.delivered_ms) AS delivered,
       count(*) FILTER (WHERE f.returned) AS returned,
       count(*) FILTER (WHERE f.undelivered) AS undelivered,
       avg((f.delivered_ms - f.shipped_ms) / 3600000.0) FILTER (WHERE f.delivered_ms >= f.shipped_ms) AS avg_transit_hours
FROM cur c LEFT JOIN f ON f.order_id = c.id
GROUP BY 1
