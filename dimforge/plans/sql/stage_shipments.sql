WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
)
SELECT batch_id, shipmentAddress.id AS ShipmentAddressId, id AS OrderId, customerId AS CustomerId,
       cargoProviderName AS CargoProviderName, cargoTrackingNumber AS CargoTrackingNumber,
       shipmentPackageStatus AS ShipmentPackageStatus, deliveryAddressType AS DeliveryAddressType,
       cargoTrackingLink AS CargoTrackingLink, epoch_ms(agreedDeliveryDate) AS AgreedDeliveryDate,
       epoch_ms(originShipmentDate) AS OriginShipmentDate, epoch_ms(estimatedDeliveryStartDate) AS EstimatedDeliveryStartDate,
       epoch_ms(estimatedDeliveryEndDate) AS EstimatedDeliveryEndDate,
       epoch_ms(agreedDeliveryExtensionStartDate) AS AgreedDeliveryExtensionStartDate,
       epoch_ms(agreedDeliveryExtensionEndDate) AS AgreedDeliveryExtensionEndDate
FROM valid
