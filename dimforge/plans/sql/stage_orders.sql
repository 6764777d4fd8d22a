WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
)
SELECT batch_id, id AS OrderId, orderNumber AS OrderNumber, warehouseId AS WarehouseId,
       epoch_ms(orderDate) AS OrderDate, epoch_ms(lastModifiedDate) AS LastModifiedDate, status AS OrderStatus,
       deliveryType AS DeliveryType, commercial AS IsCommercial, customerId AS CustomerId,
       CAST(totalPrice AS DECIMAL(18,2)) AS TotalPrice, CAST(totalDiscount AS DECIMAL(18,2)) AS TotalDiscount,
       currencyCode AS CurrencyCode, fastDelivery AS IsFastDelivery, giftBoxRequested AS IsGiftBoxRequest
FROM valid
