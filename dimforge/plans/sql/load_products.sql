WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
),
p AS (SELECT batch_id, unnest(lines) AS line FROM valid)
SELECT line.productCode AS ProductCode, line.sku AS ProductSku, line.barcode AS ProductBarcode,
       CAST(line.price AS DECIMAL(18,2)) AS Price, line.productSize AS ProductSize, line.productColor AS ProductColor,
       line.productOrigin AS ProductOrigin, CAST(line.amount AS DECIMAL(18,2)) AS Amount
FROM p WHERE batch_id = (SELECT max(batch_id) FROM p)
