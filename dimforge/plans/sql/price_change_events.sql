WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1),
l AS (
  SELECT line.productCode AS productCode, orderDate, id AS order_id, line.id AS line_id,
         CAST(line.price AS DECIMAL(18,2)) AS price
  FROM (SELECT id, orderDate, unnest(lines) AS line FROM cur)
  WHERE line.productCode IS NOT NULL AND line.price IS NOT NULL
), p AS (
  SELECT *, lag(price) OVER (PARTITION BY productCode ORDER BY orderDate, order_id, line_id) AS old_price FROM l
)
SELECT productCode, epoch_ms(orderDate) AS changed_at, order_id, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN CAST((price - old_price) / old_price * 100 AS DOUBLE) END AS pct_change
FROM p WHERE old_price IS NOT NULL AND old_price <> price
