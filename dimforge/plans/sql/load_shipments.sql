WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
),
s AS (
  SELECT batch_id, lastModifiedDate AS v, shipmentAddress.id AS ShipmentAddressId, id AS OrderId, customerId AS CustomerId,
         cargoProviderName AS CargoProviderName, cargoTrackingNumber AS CargoTrackingNumber,
         shipmentPackageStatus AS ShipmentPackageStatus, deliveryAddressType AS DeliveryAddressType,
         cargoTrackingLink AS CargoTrackingLink, epoch_ms(agreedDeliveryDate) AS AgreedDeliveryDate,
         epoch_ms(originShipmentDate) AS OriginShipmentDate, epoch_ms(estimatedDeliveryStartDate) AS EstimatedDeliveryStartDate,
         epoch_ms(estimatedDeliveryEndDate) AS EstimatedDeliveryEndDate,
         epoch_ms(agreedDeliveryExtensionStartDate) AS AgreedDeliveryExtensionStartDate,
         epoch_ms(agreedDeliveryExtensionEndDate) AS AgreedDeliveryExtensionEndDate
  FROM valid
), f AS (SELECT OrderId, min(batch_id) AS fb, max(batch_id) AS lb FROM s GROUP BY 1),
base AS (SELECT s.* FROM s JOIN f USING (OrderId) WHERE s.batch_id = f.fb),
ch AS (
  SELECT * FROM (
    SELECT s.*, 1 AS k, row_number() OVER (PARTITION BY s.OrderId ORDER BY v DESC, ShipmentPackageStatus DESC NULLS LAST, AgreedDeliveryDate DESC NULLS LAST, OriginShipmentDate DESC NULLS LAST, EstimatedDeliveryStartDate DESC NULLS LAST, EstimatedDeliveryEndDate DESC NULLS LAST, AgreedDeliveryExtensionStartDate DESC NULLS LAST, AgreedDeliveryExtensionEndDate DESC NULLS LAST) AS r
    FROM s JOIN f USING (OrderId) WHERE s.batch_id = f.lb AND f.lb > f.fb
  ) WHERE r = 1
)
SELECT b.ShipmentAddressId, b.OrderId, b.CustomerId, b.CargoProviderName, b.CargoTrackingNumber,
       CASE WHEN c.k IS NULL THEN b.ShipmentPackageStatus ELSE c.ShipmentPackageStatus END AS ShipmentPackageStatus,
       b.DeliveryAddressType, b.CargoTrackingLink,
       CASE WHEN c.k IS NULL THEN b.AgreedDeliveryDate ELSE c.AgreedDeliveryDate END AS AgreedDeliveryDate,
       CASE WHEN c.k IS NULL THEN b.OriginShipmentDate ELSE c.OriginShipmentDate END AS OriginShipmentDate,
       CASE WHEN c.k IS NULL THEN b.EstimatedDeliveryStartDate ELSE c.EstimatedDeliveryStartDate END AS EstimatedDeliveryStartDate,
       CASE WHEN c.k IS NULL THEN b.EstimatedDeliveryEndDate ELSE c.EstimatedDeliveryEndDate END AS EstimatedDeliveryEndDate,
       CASE WHEN c.k IS NULL THEN b.AgreedDeliveryExtensionStartDate ELSE c.AgreedDeliveryExtensionStartDate END AS AgreedDeliveryExtensionStartDate,
       CASE WHEN c.k IS NULL THEN b.AgreedDeliveryExtensionEndDate ELSE c.AgreedDeliveryExtensionEndDate END AS AgreedDeliveryExtensionEndDate
FROM base b LEFT JOIN ch c ON c.OrderId = b.OrderId
