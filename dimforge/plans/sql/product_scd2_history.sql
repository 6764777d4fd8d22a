WITH v AS (SELECT DISTINCT ON (batch_id, id, lastModifiedDate) * FROM order_docs),
l AS (
  SELECT line.productCode AS productCode, lastModifiedDate, batch_id, id AS order_id, line.id AS line_id,
         line.sku AS sku, line.barcode AS barcode, line.productSize AS productSize, line.productColor AS productColor,
         line.productOrigin AS productOrigin, CAST(line.price AS DECIMAL(18,2)) AS price
  FROM (SELECT id, lastModifiedDate, batch_id, unnest(lines) AS line FROM v)
  WHERE line.productCode IS NOT NULL
), c AS (
  SELECT *, lag(struct_pack(sku, barcode, productSize, productColor, productOrigin, price)) OVER w AS prev,
         row_number() OVER w AS n
  FROM l WINDOW w AS (PARTITION BY productCode ORDER BY lastModifiedDate, batch_id, order_id, line_id)
), s AS (
  SELECT * FROM c
  WHERE n = 1 OR prev IS DISTINCT FROM struct_pack(sku, barcode, productSize, productColor, productOrigin, price)
), p AS (SELECT *, lead(lastModifiedDate) OVER (PARTITION BY productCode ORDER BY lastModifiedDate, batch_id, order_id, line_id) AS nxt FROM s)
SELECT productCode, sku, barcode, productSize, productColor, productOrigin, price,
       epoch_ms(lastModifiedDate) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM p
