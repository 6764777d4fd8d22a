WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
), batches AS (SELECT DISTINCT batch_id FROM order_docs),
hist AS (SELECT batch_id, id AS OrderId FROM (SELECT batch_id, id, unnest(packageHistories) AS h FROM valid)),
prod AS (SELECT batch_id FROM (SELECT batch_id, unnest(lines) AS line FROM valid)),
det AS (SELECT batch_id FROM (SELECT batch_id, unnest(line.discountDetails) AS d FROM (SELECT batch_id, unnest(lines) AS line FROM valid))),
addr AS (
  SELECT batch_id, invoiceAddress.id AS Id, id AS OrderId, 'invoiceAddress' AS t FROM valid
  UNION ALL SELECT batch_id, shipmentAddress.id, id, 'shipmentAddress' FROM valid
),
fact AS (
  SELECT * FROM (WITH valid AS (
    SELECT * FROM order_docs
    WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
      AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
      AND len(list_filter(lines, lambda x: x IS NULL)) = 0
      AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
  ), l AS (
    SELECT batch_id, id, orderDate, unnest(lines) AS line FROM valid
  ), d AS (
    SELECT batch_id, id, orderDate, line, unnest(line.discountDetails) AS det FROM l
  ), s AS (
    SELECT batch_id, id AS OrderId, line.id AS OrderLineId, line.merchantId AS MerchantId,
           CAST(epoch_ms(orderDate) AS DATE) AS OrderDate, line.productCode AS ProductCode,
           line.quantity AS Quantity, CAST(line.price AS DECIMAL(18,2)) AS UnitPrice,
           CAST(det.lineItemPrice AS DECIMAL(18,2)) AS lineItemPrice,
           CAST(det.lineItemDiscount AS DECIMAL(18,2)) AS lineItemDiscount,
           CAST(det.lineItemTyDiscount AS DECIMAL(18,2)) AS lineItemTyDiscount,
           line.currencyCode AS CurrencyCode, line.salesCampaignId AS SalesCampaignId,
           CAST(line.vatBaseAmount AS DECIMAL(18,2)) AS VatBaseAmount,
           line.orderLineItemStatusName AS OrderLineItemStatusName
    FROM d
  )
  SELECT batch_id, OrderDate, OrderId, OrderLineId, MerchantId, ProductCode, CurrencyCode, UnitPrice,
         sum(Quantity) AS OrderLineTotalQuantity,
         CAST(sum(lineItemPrice) AS DECIMAL(38,2)) AS OrderLineTotalItemPrice,
         CAST(sum(lineItemDiscount) AS DECIMAL(38,2)) AS OrderLineTotalItemDiscount,
         CAST(sum(lineItemTyDiscount) AS DECIMAL(38,2)) AS OrderLineTotalItemTyDiscount,
         CAST(sum(lineItemPrice * Quantity - Quantity * lineItemDiscount) AS DECIMAL(38,2)) AS OrderLineTotalAmountWoVat,
         CAST(sum(VatBaseAmount * Quantity - Quantity * lineItemDiscount) AS DECIMAL(38,2)) AS OrderLineTotalAmountVat,
         CAST(sum(VatBaseAmount) AS DECIMAL(38,2)) AS OrderLineTotalVatBaseAmount,
         CAST(sum(lineItemPrice) - sum(VatBaseAmount) AS DECIMAL(38,2)) AS OrderLineItemTax,
         SalesCampaignId, OrderLineItemStatusName
  FROM s
  GROUP BY batch_id, OrderDate, OrderId, OrderLineId, MerchantId, ProductCode, CurrencyCode, UnitPrice, SalesCampaignId, OrderLineItemStatusName
  )
),
staged AS (
  SELECT batch_id, 'Dim.Customers' AS table_name, count(*) AS n FROM valid GROUP BY 1
  UNION ALL SELECT batch_id, 'Dim.Product', count(*) FROM prod GROUP BY 1
  UNION ALL SELECT batch_id, 'Dim.Orders', count(*) FROM valid GROUP BY 1
  UNION ALL SELECT batch_id, 'Dim.OrderAddress', count(*) FROM addr GROUP BY 1
  UNION ALL SELECT batch_id, 'Dim.Shipment', count(*) FROM valid GROUP BY 1
  UNION ALL SELECT batch_id, 'Dim.OrderPackageHistory', count(*) FROM hist GROUP BY 1
  UNION ALL SELECT batch_id, 'Fact.OrderLines', count(*) FROM fact GROUP BY 1
),
inserted AS (
  SELECT batch_id, 'Dim.Orders' AS table_name, count(*) AS n FROM (
    SELECT batch_id, min(batch_id) OVER (PARTITION BY id) AS fb FROM valid) WHERE batch_id = fb GROUP BY 1
  UNION ALL SELECT batch_id, 'Dim.Shipment', count(*) FROM (
    SELECT batch_id, min(batch_id) OVER (PARTITION BY id) AS fb FROM valid) WHERE batch_id = fb GROUP BY 1
  UNION ALL SELECT batch_id, 'Dim.OrderAddress', count(*) FROM (
    SELECT batch_id, Id, min(batch_id) OVER (PARTITION BY Id, OrderId, t) AS fb FROM addr) WHERE Id IS NULL OR batch_id = fb GROUP BY 1
  UNION ALL SELECT batch_id, 'Fact.OrderLines', count(*) FROM (
    SELECT batch_id, OrderLineId, min(batch_id) OVER (PARTITION BY OrderId, OrderDate, OrderLineId) AS fb FROM fact)
    WHERE OrderLineId IS NULL OR batch_id = fb GROUP BY 1
  UNION ALL SELECT batch_id, 'Dim.OrderPackageHistory', sum(n - prev) FROM (
    SELECT batch_id, n, coalesce(lag(n) OVER (PARTITION BY OrderId ORDER BY batch_id), 0) AS prev
    FROM (SELECT batch_id, OrderId, count(*) AS n FROM hist GROUP BY 1, 2)) GROUP BY 1
),
grid AS (
  SELECT b.batch_id, t.table_name FROM batches b CROSS JOIN (VALUES ('Dim.Customers'), ('Dim.Product'), ('Dim.Orders'),
    ('Dim.OrderAddress'), ('Dim.Shipment'), ('Dim.OrderPackageHistory'), ('Fact.OrderLines')) AS t(table_name)
),
g AS (
  SELECT grid.batch_id, grid.table_name, coalesce(s.n, 0) AS rows_staged, coalesce(i.n, 0) AS added
  FROM grid LEFT JOIN staged s USING (batch_id, table_name) LEFT JOIN inserted i USING (batch_id, table_name)
)
SELECT batch_id, table_name, rows_staged,
       CAST(CASE WHEN table_name IN ('Dim.Customers', 'Dim.Product')
            THEN coalesce(last_value(CASE WHEN rows_staged > 0 THEN rows_staged END IGNORE NULLS)
                          OVER (PARTITION BY table_name ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
            ELSE sum(added) OVER (PARTITION BY table_name ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       END AS BIGINT) AS rows_after,
       CASE WHEN rows_staged > 0 THEN 'loaded' ELSE 'skipped' END AS status
FROM g
