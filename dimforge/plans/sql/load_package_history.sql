WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
),
s AS (
  SELECT batch_id, id AS OrderId, CASE WHEN len(lines) > 0 THEN lines[len(lines)].productCode END AS ProductCode,
         h.status AS Status, epoch_ms(h.createdDate) AS CreatedDate
  FROM (SELECT batch_id, id, lines, unnest(packageHistories) AS h FROM valid)
), m AS (SELECT OrderId, max(batch_id) AS lb FROM s GROUP BY 1)
SELECT s.OrderId, s.ProductCode, s.Status, s.CreatedDate FROM s JOIN m ON m.OrderId = s.OrderId AND s.batch_id = m.lb
