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
