WITH agg AS (
  WITH valid AS (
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
), keyed AS (SELECT * FROM agg WHERE OrderId IS NOT NULL AND OrderDate IS NOT NULL AND OrderLineId IS NOT NULL),
f AS (SELECT OrderId, OrderDate, OrderLineId, min(batch_id) AS fb, max(batch_id) AS lb FROM keyed GROUP BY ALL),
base AS (SELECT keyed.* FROM keyed JOIN f USING (OrderId, OrderDate, OrderLineId) WHERE keyed.batch_id = f.fb),
ch AS (
  SELECT * FROM (
    SELECT keyed.*, 1 AS k, row_number() OVER (PARTITION BY keyed.OrderId, keyed.OrderDate, keyed.OrderLineId ORDER BY CurrencyCode DESC NULLS LAST, UnitPrice DESC NULLS LAST, OrderLineTotalQuantity DESC NULLS LAST, OrderLineTotalItemPrice DESC NULLS LAST, OrderLineTotalItemDiscount DESC NULLS LAST, OrderLineTotalItemTyDiscount DESC NULLS LAST, OrderLineTotalAmountWoVat DESC NULLS LAST, OrderLineTotalAmountVat DESC NULLS LAST, OrderLineTotalVatBaseAmount DESC NULLS LAST, OrderLineItemTax DESC NULLS LAST, SalesCampaignId DESC NULLS LAST, OrderLineItemStatusName DESC NULLS LAST) AS r
    FROM keyed JOIN f USING (OrderId, OrderDate, OrderLineId) WHERE keyed.batch_id = f.lb AND f.lb > f.fb
  ) WHERE r = 1
)
SELECT b.OrderDate, b.OrderId, b.OrderLineId, b.MerchantId, b.ProductCode, CASE WHEN c.k IS NULL THEN b.CurrencyCode ELSE c.CurrencyCode END AS CurrencyCode, CASE WHEN c.k IS NULL THEN b.UnitPrice ELSE c.UnitPrice END AS UnitPrice, CASE WHEN c.k IS NULL THEN b.OrderLineTotalQuantity ELSE c.OrderLineTotalQuantity END AS OrderLineTotalQuantity, CASE WHEN c.k IS NULL THEN b.OrderLineTotalItemPrice ELSE c.OrderLineTotalItemPrice END AS OrderLineTotalItemPrice, CASE WHEN c.k IS NULL THEN b.OrderLineTotalItemDiscount ELSE c.OrderLineTotalItemDiscount END AS OrderLineTotalItemDiscount, CASE WHEN c.k IS NULL THEN b.OrderLineTotalItemTyDiscount ELSE c.OrderLineTotalItemTyDiscount END AS OrderLineTotalItemTyDiscount, CASE WHEN c.k IS NULL THEN b.OrderLineTotalAmountWoVat ELSE c.OrderLineTotalAmountWoVat END AS OrderLineTotalAmountWoVat, CASE WHEN c.k IS NULL THEN b.OrderLineTotalAmountVat ELSE c.OrderLineTotalAmountVat END AS OrderLineTotalAmountVat, CASE WHEN c.k IS NULL THEN b.OrderLineTotalVatBaseAmount ELSE c.OrderLineTotalVatBaseAmount END AS OrderLineTotalVatBaseAmount, CASE WHEN c.k IS NULL THEN b.OrderLineItemTax ELSE c.OrderLineItemTax END AS OrderLineItemTax, CASE WHEN c.k IS NULL THEN b.SalesCampaignId ELSE c.SalesCampaignId END AS SalesCampaignId, CASE WHEN c.k IS NULL THEN b.OrderLineItemStatusName ELSE c.OrderLineItemStatusName END AS OrderLineItemStatusName
FROM base b LEFT JOIN ch c ON c.OrderId = b.OrderId AND c.OrderDate = b.OrderDate AND c.OrderLineId = b.OrderLineId
UNION ALL
SELECT OrderDate, OrderId, OrderLineId, MerchantId, ProductCode, CurrencyCode, UnitPrice, OrderLineTotalQuantity, OrderLineTotalItemPrice, OrderLineTotalItemDiscount, OrderLineTotalItemTyDiscount, OrderLineTotalAmountWoVat, OrderLineTotalAmountVat, OrderLineTotalVatBaseAmount, OrderLineItemTax, SalesCampaignId, OrderLineItemStatusName
FROM agg WHERE NOT (OrderId IS NOT NULL AND OrderDate IS NOT NULL AND OrderLineId IS NOT NULL)
