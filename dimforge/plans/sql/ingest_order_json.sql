WITH src AS (
  SELECT file_name, line_no, landed_at, CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END AS p,
         coalesce(json_valid(CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END), FALSE) AS valid_json
  FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, payload) AS arrival FROM order_json
    ) WHERE arrival = 1
  )
), src2 AS (SELECT *, CASE WHEN valid_json THEN json_type(p) = 'OBJECT' ELSE FALSE END AS ok FROM src),
good AS (SELECT * FROM src2 WHERE ok),
line_el AS (
  SELECT file_name, line_no, landed_at, unnest(json_extract(p, '$.lines[*]')) AS e FROM good WHERE json_type(p, '$.lines') = 'ARRAY'
),
detail_el AS (
  SELECT file_name, line_no, landed_at, unnest(json_extract(e, '$.discountDetails[*]')) AS e FROM line_el
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.discountDetails') = 'ARRAY'
),
history_el AS (
  SELECT file_name, line_no, landed_at, unnest(json_extract(p, '$.packageHistories[*]')) AS e FROM good WHERE json_type(p, '$.packageHistories') = 'ARRAY'
),
v AS (
SELECT file_name, line_no, landed_at, 'malformed' AS kind, '' AS path FROM src2 WHERE NOT ok
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'id' FROM good WHERE TRUE AND json_type(p, '$.id') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'id' FROM good WHERE TRUE AND json_type(p, '$.id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'orderNumber' FROM good WHERE TRUE AND json_type(p, '$.orderNumber') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'orderNumber' FROM good WHERE TRUE AND json_type(p, '$.orderNumber') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'customerId' FROM good WHERE TRUE AND json_type(p, '$.customerId') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'customerId' FROM good WHERE TRUE AND json_type(p, '$.customerId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'warehouseId' FROM good WHERE TRUE AND json_type(p, '$.warehouseId') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'warehouseId' FROM good WHERE TRUE AND json_type(p, '$.warehouseId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'timeSlotId' FROM good WHERE TRUE AND json_type(p, '$.timeSlotId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'status' FROM good WHERE TRUE AND json_type(p, '$.status') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'status' FROM good WHERE TRUE AND json_type(p, '$.status') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'orderDate' FROM good WHERE TRUE AND json_type(p, '$.orderDate') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'orderDate' FROM good WHERE TRUE AND json_type(p, '$.orderDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lastModifiedDate' FROM good WHERE TRUE AND json_type(p, '$.lastModifiedDate') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lastModifiedDate' FROM good WHERE TRUE AND json_type(p, '$.lastModifiedDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'currencyCode' FROM good WHERE TRUE AND json_type(p, '$.currencyCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'currencyCode' FROM good WHERE TRUE AND json_type(p, '$.currencyCode') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'deliveryType' FROM good WHERE TRUE AND json_type(p, '$.deliveryType') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'deliveryType' FROM good WHERE TRUE AND json_type(p, '$.deliveryType') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'commercial' FROM good WHERE TRUE AND json_type(p, '$.commercial') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'commercial' FROM good WHERE TRUE AND json_type(p, '$.commercial') NOT IN ('NULL', 'BOOLEAN')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'fastDelivery' FROM good WHERE TRUE AND json_type(p, '$.fastDelivery') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'fastDelivery' FROM good WHERE TRUE AND json_type(p, '$.fastDelivery') NOT IN ('NULL', 'BOOLEAN')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'fastDeliveryType' FROM good WHERE TRUE AND json_type(p, '$.fastDeliveryType') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'giftBoxRequested' FROM good WHERE TRUE AND json_type(p, '$.giftBoxRequested') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'giftBoxRequested' FROM good WHERE TRUE AND json_type(p, '$.giftBoxRequested') NOT IN ('NULL', 'BOOLEAN')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'micro' FROM good WHERE TRUE AND json_type(p, '$.micro') NOT IN ('NULL', 'BOOLEAN')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'groupDeal' FROM good WHERE TRUE AND json_type(p, '$.groupDeal') NOT IN ('NULL', 'BOOLEAN')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'deliveredByService' FROM good WHERE TRUE AND json_type(p, '$.deliveredByService') NOT IN ('NULL', 'BOOLEAN')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'agreedDeliveryDateExtendible' FROM good WHERE TRUE AND json_type(p, '$.agreedDeliveryDateExtendible') NOT IN ('NULL', 'BOOLEAN')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'customerFirstName' FROM good WHERE TRUE AND json_type(p, '$.customerFirstName') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'customerFirstName' FROM good WHERE TRUE AND json_type(p, '$.customerFirstName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'customerLastName' FROM good WHERE TRUE AND json_type(p, '$.customerLastName') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'customerLastName' FROM good WHERE TRUE AND json_type(p, '$.customerLastName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'customerEmail' FROM good WHERE TRUE AND json_type(p, '$.customerEmail') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'customerEmail' FROM good WHERE TRUE AND json_type(p, '$.customerEmail') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'tcIdentityNumber' FROM good WHERE TRUE AND json_type(p, '$.tcIdentityNumber') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'tcIdentityNumber' FROM good WHERE TRUE AND json_type(p, '$.tcIdentityNumber') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'taxNumber' FROM good WHERE TRUE AND json_type(p, '$.taxNumber') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'taxNumber' FROM good WHERE TRUE AND json_type(p, '$.taxNumber') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'totalPrice' FROM good WHERE TRUE AND json_type(p, '$.totalPrice') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'totalPrice' FROM good WHERE TRUE AND json_type(p, '$.totalPrice') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'totalDiscount' FROM good WHERE TRUE AND json_type(p, '$.totalDiscount') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'totalDiscount' FROM good WHERE TRUE AND json_type(p, '$.totalDiscount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'grossAmount' FROM good WHERE TRUE AND json_type(p, '$.grossAmount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'totalTyDiscount' FROM good WHERE TRUE AND json_type(p, '$.totalTyDiscount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'cargoProviderName' FROM good WHERE TRUE AND json_type(p, '$.cargoProviderName') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'cargoProviderName' FROM good WHERE TRUE AND json_type(p, '$.cargoProviderName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'cargoTrackingNumber' FROM good WHERE TRUE AND json_type(p, '$.cargoTrackingNumber') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'cargoTrackingNumber' FROM good WHERE TRUE AND json_type(p, '$.cargoTrackingNumber') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'cargoTrackingLink' FROM good WHERE TRUE AND json_type(p, '$.cargoTrackingLink') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'cargoTrackingLink' FROM good WHERE TRUE AND json_type(p, '$.cargoTrackingLink') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'deliveryAddressType' FROM good WHERE TRUE AND json_type(p, '$.deliveryAddressType') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'deliveryAddressType' FROM good WHERE TRUE AND json_type(p, '$.deliveryAddressType') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentPackageStatus' FROM good WHERE TRUE AND json_type(p, '$.shipmentPackageStatus') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentPackageStatus' FROM good WHERE TRUE AND json_type(p, '$.shipmentPackageStatus') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'scheduledDeliveryStoreId' FROM good WHERE TRUE AND json_type(p, '$.scheduledDeliveryStoreId') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'agreedDeliveryDate' FROM good WHERE TRUE AND json_type(p, '$.agreedDeliveryDate') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'agreedDeliveryDate' FROM good WHERE TRUE AND json_type(p, '$.agreedDeliveryDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'originShipmentDate' FROM good WHERE TRUE AND json_type(p, '$.originShipmentDate') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'originShipmentDate' FROM good WHERE TRUE AND json_type(p, '$.originShipmentDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'estimatedDeliveryStartDate' FROM good WHERE TRUE AND json_type(p, '$.estimatedDeliveryStartDate') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'estimatedDeliveryStartDate' FROM good WHERE TRUE AND json_type(p, '$.estimatedDeliveryStartDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'estimatedDeliveryEndDate' FROM good WHERE TRUE AND json_type(p, '$.estimatedDeliveryEndDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'extendedAgreedDeliveryDate' FROM good WHERE TRUE AND json_type(p, '$.extendedAgreedDeliveryDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'agreedDeliveryExtensionStartDate' FROM good WHERE TRUE AND json_type(p, '$.agreedDeliveryExtensionStartDate') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'agreedDeliveryExtensionStartDate' FROM good WHERE TRUE AND json_type(p, '$.agreedDeliveryExtensionStartDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'agreedDeliveryExtensionEndDate' FROM good WHERE TRUE AND json_type(p, '$.agreedDeliveryExtensionEndDate') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'agreedDeliveryExtensionEndDate' FROM good WHERE TRUE AND json_type(p, '$.agreedDeliveryExtensionEndDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines' FROM good WHERE json_type(p, '$.lines') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'null_container', 'lines' FROM good WHERE json_type(p, '$.lines') = 'NULL'
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines' FROM good WHERE json_type(p, '$.lines') NOT IN ('NULL', 'ARRAY')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'packageHistories' FROM good WHERE json_type(p, '$.packageHistories') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'null_container', 'packageHistories' FROM good WHERE json_type(p, '$.packageHistories') = 'NULL'
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'packageHistories' FROM good WHERE json_type(p, '$.packageHistories') NOT IN ('NULL', 'ARRAY')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress' FROM good WHERE json_type(p, '$.invoiceAddress') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'null_container', 'invoiceAddress' FROM good WHERE json_type(p, '$.invoiceAddress') = 'NULL'
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress' FROM good WHERE json_type(p, '$.invoiceAddress') NOT IN ('NULL', 'OBJECT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress' FROM good WHERE json_type(p, '$.shipmentAddress') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'null_container', 'shipmentAddress' FROM good WHERE json_type(p, '$.shipmentAddress') = 'NULL'
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress' FROM good WHERE json_type(p, '$.shipmentAddress') NOT IN ('NULL', 'OBJECT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.id' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.id') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.id' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.city' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.city') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.city' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.city') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.phone' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.phone') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.phone' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.phone') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.company' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.company') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.company' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.company') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.address1' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.address1') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.address1' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.address1') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.address2' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.address2') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.address2' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.address2') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.cityCode' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.cityCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.cityCode' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.cityCode') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.district' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.district') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.district' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.district') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.fullName' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.fullName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.lastName' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.lastName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.firstName' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.firstName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.districtId' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.districtId') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.districtId' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.districtId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.postalCode' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.postalCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.postalCode' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.postalCode') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.countryCode' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.countryCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.countryCode' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.countryCode') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.fullAddress' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.fullAddress') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.fullAddress' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.fullAddress') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.neighborhood' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.neighborhood') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.neighborhood' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.neighborhood') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'invoiceAddress.neighborhoodId' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.neighborhoodId') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'invoiceAddress.neighborhoodId' FROM good WHERE json_type(p, '$.invoiceAddress') = 'OBJECT' AND json_type(json_extract(p, '$.invoiceAddress'), '$.neighborhoodId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.id' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.id') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.id' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.city' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.city') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.city' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.city') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.phone' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.phone') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.company' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.company') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.company' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.company') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.address1' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.address1') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.address1' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.address1') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.address2' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.address2') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.address2' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.address2') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.cityCode' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.cityCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.cityCode' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.cityCode') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.district' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.district') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.district' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.district') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.fullName' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.fullName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.lastName' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.lastName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.firstName' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.firstName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.districtId' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.districtId') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.districtId' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.districtId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.postalCode' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.postalCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.postalCode' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.postalCode') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.countryCode' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.countryCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.countryCode' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.countryCode') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.fullAddress' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.fullAddress') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.fullAddress' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.fullAddress') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.neighborhood' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.neighborhood') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.neighborhood' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.neighborhood') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'shipmentAddress.neighborhoodId' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.neighborhoodId') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'shipmentAddress.neighborhoodId' FROM good WHERE json_type(p, '$.shipmentAddress') = 'OBJECT' AND json_type(json_extract(p, '$.shipmentAddress'), '$.neighborhoodId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[]' FROM line_el WHERE json_type(e) <> 'OBJECT'
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].id' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.id') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].id' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].sku' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.sku') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].sku' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.sku') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].price' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.price') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].price' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.price') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].amount' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.amount') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].amount' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.amount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].barcode' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.barcode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].barcode' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.barcode') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].discount' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.discount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].quantity' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.quantity') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].quantity' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.quantity') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].merchantId' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.merchantId') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].merchantId' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.merchantId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].tyDiscount' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.tyDiscount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].merchantSku' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.merchantSku') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].productCode' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].productCode' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productCode') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].productName' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].productSize' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productSize') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].productSize' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productSize') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].currencyCode' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.currencyCode') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].currencyCode' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.currencyCode') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].productColor' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productColor') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].productColor' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productColor') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].productOrigin' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productOrigin') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].productOrigin' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.productOrigin') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].vatBaseAmount' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.vatBaseAmount') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].vatBaseAmount' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.vatBaseAmount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].salesCampaignId' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.salesCampaignId') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].salesCampaignId' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.salesCampaignId') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].orderLineItemStatusName' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.orderLineItemStatusName') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].orderLineItemStatusName' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.orderLineItemStatusName') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].discountDetails' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.discountDetails') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].discountDetails' FROM line_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.discountDetails') NOT IN ('NULL', 'ARRAY')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].discountDetails[]' FROM detail_el WHERE json_type(e) <> 'OBJECT'
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].discountDetails[].lineItemPrice' FROM detail_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.lineItemPrice') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].discountDetails[].lineItemPrice' FROM detail_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.lineItemPrice') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].discountDetails[].lineItemDiscount' FROM detail_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.lineItemDiscount') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].discountDetails[].lineItemDiscount' FROM detail_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.lineItemDiscount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'missing', 'lines[].discountDetails[].lineItemTyDiscount' FROM detail_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.lineItemTyDiscount') IS NULL
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'lines[].discountDetails[].lineItemTyDiscount' FROM detail_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.lineItemTyDiscount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'packageHistories[]' FROM history_el WHERE json_type(e) <> 'OBJECT'
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'packageHistories[].status' FROM history_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.status') NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT file_name, line_no, landed_at, 'type', 'packageHistories[].createdDate' FROM history_el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.createdDate') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
),
bad AS (SELECT DISTINCT file_name, line_no, landed_at FROM v)
SELECT g.file_name, g.line_no, g.landed_at,
       CAST(floor((epoch_us(g.landed_at) - epoch_us(TIMESTAMPTZ '2023-01-01 00:00:00+00')) / 604800000000.0) AS BIGINT) AS batch_id,
       CAST(json_extract_string(g.p, '$.id') AS BIGINT) AS id,
       CAST(json_extract_string(g.p, '$.lastModifiedDate') AS BIGINT) AS lastModifiedDate
FROM good g ANTI JOIN bad b ON b.file_name = g.file_name AND b.line_no = g.line_no AND b.landed_at = g.landed_at
