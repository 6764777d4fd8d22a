SELECT batch_id, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "id" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'orderNumber' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "orderNumber" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "orderNumber" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'customerId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customerId" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "customerId" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'warehouseId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "warehouseId" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "warehouseId" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'timeSlotId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timeSlotId" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "timeSlotId" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "status" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "status" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'orderDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "orderDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "orderDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'lastModifiedDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lastModifiedDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "lastModifiedDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'currencyCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "currencyCode" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "currencyCode" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'deliveryType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "deliveryType" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "deliveryType" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'commercial' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "commercial" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'fastDelivery' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "fastDelivery" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'fastDeliveryType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "fastDeliveryType" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "fastDeliveryType" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'giftBoxRequested' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "giftBoxRequested" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'micro' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "micro" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'groupDeal' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "groupDeal" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'deliveredByService' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "deliveredByService" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'agreedDeliveryDateExtendible' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "agreedDeliveryDateExtendible" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'customerFirstName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customerFirstName" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "customerFirstName" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'customerLastName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customerLastName" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "customerLastName" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'customerEmail' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customerEmail" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "customerEmail" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'tcIdentityNumber' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "tcIdentityNumber" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "tcIdentityNumber" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'taxNumber' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "taxNumber" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "taxNumber" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'totalPrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "totalPrice" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'totalDiscount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "totalDiscount" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'grossAmount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "grossAmount" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'totalTyDiscount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "totalTyDiscount" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'cargoProviderName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cargoProviderName" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "cargoProviderName" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'cargoTrackingNumber' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cargoTrackingNumber" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "cargoTrackingNumber" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'cargoTrackingLink' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cargoTrackingLink" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "cargoTrackingLink" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'deliveryAddressType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "deliveryAddressType" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "deliveryAddressType" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'shipmentPackageStatus' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "shipmentPackageStatus" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "shipmentPackageStatus" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'scheduledDeliveryStoreId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "scheduledDeliveryStoreId" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE "scheduledDeliveryStoreId" = '') AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'agreedDeliveryDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "agreedDeliveryDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "agreedDeliveryDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'originShipmentDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "originShipmentDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "originShipmentDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'estimatedDeliveryStartDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "estimatedDeliveryStartDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "estimatedDeliveryStartDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'estimatedDeliveryEndDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "estimatedDeliveryEndDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "estimatedDeliveryEndDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'extendedAgreedDeliveryDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "extendedAgreedDeliveryDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "extendedAgreedDeliveryDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'agreedDeliveryExtensionStartDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "agreedDeliveryExtensionStartDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "agreedDeliveryExtensionStartDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'agreedDeliveryExtensionEndDate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "agreedDeliveryExtensionEndDate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "agreedDeliveryExtensionEndDate" = 0) AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'invoiceAddress' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "invoiceAddress" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'shipmentAddress' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "shipmentAddress" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'lines' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lines" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
UNION ALL
SELECT batch_id, 'packageHistories' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "packageHistories" IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS zeros FROM order_docs GROUP BY batch_id
