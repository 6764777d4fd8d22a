SELECT 'Dim.Customers' AS table_name, 'published' AS status, (SELECT count(*) FROM (
WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
)
SELECT customerId AS CustomerId, customerFirstName AS CustomerFirstName, customerLastName AS CustomerLastName,
       customerEmail AS CustomerEmail, invoiceAddress.phone AS PhoneNumber, tcIdentityNumber AS TcIdentityNumber,
       taxNumber AS TaxNumber
FROM valid WHERE batch_id = (SELECT max(batch_id) FROM valid)
)) AS rows
UNION ALL
SELECT 'Dim.Product' AS table_name, 'published' AS status, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'Dim.Orders' AS table_name, 'published' AS status, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'Dim.OrderAddress' AS table_name, 'published' AS status, (SELECT count(*) FROM (
WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
), a AS (
  SELECT batch_id, lastModifiedDate AS v, id, customerId, 'invoiceAddress' AS tag, invoiceAddress AS ad FROM valid
  UNION ALL
  SELECT batch_id, lastModifiedDate AS v, id, customerId, 'shipmentAddress' AS tag, shipmentAddress AS ad FROM valid
), s AS (
  SELECT batch_id, v, ad.id AS Id, id AS OrderId, customerId AS CustomerId, tag AS OrderAddressType,
         ad.company AS Company, ad.address1 AS Address1, ad.address2 AS Address2, ad.cityCode AS CityCode,
         ad.city AS City, ad.districtId AS DistrictId, ad.district AS District, ad.postalCode AS PostalCode,
         ad.countryCode AS CountryCode, ad.fullAddress AS FullAddress, ad.neighborhoodId AS NeighborhoodId,
         ad.neighborhood AS Neighborhood
  FROM a
),
keyed AS (SELECT * FROM s WHERE Id IS NOT NULL),
f AS (SELECT Id, OrderId, OrderAddressType, min(batch_id) AS fb, max(batch_id) AS lb FROM keyed GROUP BY 1, 2, 3),
base AS (SELECT keyed.* FROM keyed JOIN f USING (Id, OrderId, OrderAddressType) WHERE keyed.batch_id = f.fb),
ch AS (
  SELECT * FROM (
    SELECT keyed.*, 1 AS k, row_number() OVER (PARTITION BY keyed.Id, keyed.OrderId, keyed.OrderAddressType
             ORDER BY v DESC, Company DESC NULLS LAST, Address1 DESC NULLS LAST, Address2 DESC NULLS LAST, CityCode DESC NULLS LAST, City DESC NULLS LAST, DistrictId DESC NULLS LAST, District DESC NULLS LAST, PostalCode DESC NULLS LAST, CountryCode DESC NULLS LAST, FullAddress DESC NULLS LAST, NeighborhoodId DESC NULLS LAST, Neighborhood DESC NULLS LAST) AS r
    FROM keyed JOIN f USING (Id, OrderId, OrderAddressType) WHERE keyed.batch_id = f.lb AND f.lb > f.fb
  ) WHERE r = 1
)
SELECT b.Id, b.OrderId, b.CustomerId, b.OrderAddressType,
       CASE WHEN c.k IS NULL THEN b.Company ELSE c.Company END AS Company,
       CASE WHEN c.k IS NULL THEN b.Address1 ELSE c.Address1 END AS Address1,
       CASE WHEN c.k IS NULL THEN b.Address2 ELSE c.Address2 END AS Address2,
       CASE WHEN c.k IS NULL THEN b.CityCode ELSE c.CityCode END AS CityCode,
       CASE WHEN c.k IS NULL THEN b.City ELSE c.City END AS City,
       CASE WHEN c.k IS NULL THEN b.DistrictId ELSE c.DistrictId END AS DistrictId,
       CASE WHEN c.k IS NULL THEN b.District ELSE c.District END AS District,
       CASE WHEN c.k IS NULL THEN b.PostalCode ELSE c.PostalCode END AS PostalCode,
       CASE WHEN c.k IS NULL THEN b.CountryCode ELSE c.CountryCode END AS CountryCode,
       CASE WHEN c.k IS NULL THEN b.FullAddress ELSE c.FullAddress END AS FullAddress,
       CASE WHEN c.k IS NULL THEN b.NeighborhoodId ELSE c.NeighborhoodId END AS NeighborhoodId,
       CASE WHEN c.k IS NULL THEN b.Neighborhood ELSE c.Neighborhood END AS Neighborhood
FROM base b LEFT JOIN ch c ON c.Id = b.Id AND c.OrderId = b.OrderId AND c.OrderAddressType = b.OrderAddressType
UNION ALL
SELECT Id, OrderId, CustomerId, OrderAddressType, Company, Address1, Address2, CityCode, City, DistrictId, District,
       PostalCode, CountryCode, FullAddress, NeighborhoodId, Neighborhood
FROM s WHERE Id IS NULL
)) AS rows
UNION ALL
SELECT 'Dim.Shipment' AS table_name, 'published' AS status, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'Dim.OrderPackageHistory' AS table_name, 'published' AS status, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'Fact.OrderLines' AS table_name, 'published' AS status, (SELECT count(*) FROM (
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
)) AS rows
