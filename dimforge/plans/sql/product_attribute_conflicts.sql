WITH l AS (SELECT unnest(lines) AS line FROM order_docs)
SELECT line.productCode AS productCode,
       count(DISTINCT line.sku) AS skus, count(DISTINCT line.barcode) AS barcodes,
       count(DISTINCT line.productSize) AS sizes, count(DISTINCT line.productColor) AS colors,
       count(DISTINCT line.productOrigin) AS origins, count(DISTINCT line.price) AS prices,
       count(*) AS lines
FROM l WHERE line.productCode IS NOT NULL
GROUP BY 1
HAVING greatest(count(DISTINCT line.sku), count(DISTINCT line.barcode), count(DISTINCT line.productSize),
                count(DISTINCT line.productColor), count(DISTINCT line.productOrigin), count(DISTINCT line.price)) > 1
