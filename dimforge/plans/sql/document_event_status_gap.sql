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
),
latest AS (
  SELECT * FROM (
    SELECT order_id, st, created_ms,
           row_number() OVER (PARTITION BY order_id ORDER BY created_ms DESC, event_id DESC) AS r
    FROM k) WHERE r = 1
)
SELECT c.id, c.status AS doc_status, l.st AS event_status,
       epoch_ms(c.lastModifiedDate) AS doc_modified, epoch_ms(l.created_ms) AS event_at
FROM cur c JOIN latest l ON l.order_id = c.id
WHERE trim(c.status) IS DISTINCT FROM trim(l.st)
