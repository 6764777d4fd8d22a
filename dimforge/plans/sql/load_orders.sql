WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
),
s AS (
  SELECT batch_id, id AS OrderId, orderNumber AS OrderNumber, warehouseId AS WarehouseId,
         epoch_ms(orderDate) AS OrderDate, epoch_ms(lastModifiedDate) AS LastModifiedDate, status AS OrderStatus,
         deliveryType AS DeliveryType, commercial AS IsCommercial, customerId AS CustomerId,
         CAST(totalPrice AS DECIMAL(18,2)) AS TotalPrice, CAST(totalDiscount AS DECIMAL(18,2)) AS TotalDiscount,
         currencyCode AS CurrencyCode, fastDelivery AS IsFastDelivery, giftBoxRequested AS IsGiftBoxRequest
  FROM valid
), f AS (SELECT OrderId, min(batch_id) AS fb, max(batch_id) AS lb FROM s GROUP BY 1),
base AS (SELECT s.* FROM s JOIN f USING (OrderId) WHERE s.batch_id = f.fb),
ch AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.OrderId ORDER BY s.LastModifiedDate DESC, s.OrderStatus DESC NULLS LAST,
             s.DeliveryType DESC NULLS LAST, s.TotalPrice DESC NULLS LAST, s.TotalDiscount DESC NULLS LAST) AS r
    FROM s JOIN f USING (OrderId) WHERE s.batch_id = f.lb AND f.lb > f.fb
  ) WHERE r = 1
)
SELECT b.OrderId, b.OrderNumber, b.WarehouseId, b.OrderDate,
       CASE WHEN c.OrderId IS NULL THEN b.LastModifiedDate ELSE c.LastModifiedDate END AS LastModifiedDate,
       CASE WHEN c.OrderId IS NULL THEN b.OrderStatus ELSE c.OrderStatus END AS OrderStatus,
       CASE WHEN c.OrderId IS NULL THEN b.DeliveryType ELSE c.DeliveryType END AS DeliveryType,
       b.IsCommercial, b.CustomerId,
       CASE WHEN c.OrderId IS NULL THEN b.TotalPrice ELSE c.TotalPrice END AS TotalPrice,
       CASE WHEN c.OrderId IS NULL THEN b.TotalDiscount ELSE c.TotalDiscount END AS TotalDiscount,
       b.CurrencyCode, b.IsFastDelivery, b.IsGiftBoxRequest
FROM base b LEFT JOIN ch c ON c.OrderId = b.OrderId
