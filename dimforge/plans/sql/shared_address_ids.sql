WITH r AS (
  SELECT id, lastModifiedDate, batch_id, invoiceAddress.id AS aid,
         (invoiceAddress.city IS NOT DISTINCT FROM shipmentAddress.city
          AND invoiceAddress.company IS NOT DISTINCT FROM shipmentAddress.company
          AND invoiceAddress.address1 IS NOT DISTINCT FROM shipmentAddress.address1
          AND invoiceAddress.address2 IS NOT DISTINCT FROM shipmentAddress.address2
          AND invoiceAddress.cityCode IS NOT DISTINCT FROM shipmentAddress.cityCode
          AND invoiceAddress.district IS NOT DISTINCT FROM shipmentAddress.district
          AND invoiceAddress.fullName IS NOT DISTINCT FROM shipmentAddress.fullName
          AND invoiceAddress.lastName IS NOT DISTINCT FROM shipmentAddress.lastName
          AND invoiceAddress.firstName IS NOT DISTINCT FROM shipmentAddress.firstName
          AND invoiceAddress.districtId IS NOT DISTINCT FROM shipmentAddress.districtId
          AND invoiceAddress.postalCode IS NOT DISTINCT FROM shipmentAddress.postalCode
          AND invoiceAddress.countryCode IS NOT DISTINCT FROM shipmentAddress.countryCode
          AND invoiceAddress.fullAddress IS NOT DISTINCT FROM shipmentAddress.fullAddress
          AND invoiceAddress.neighborhood IS NOT DISTINCT FROM shipmentAddress.neighborhood
          AND invoiceAddress.neighborhoodId IS NOT DISTINCT FROM shipmentAddress.neighborhoodId) AS same
  FROM order_docs
  WHERE invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL AND invoiceAddress.id = shipmentAddress.id
), n AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS docs
  FROM r
)
SELECT id, aid AS address_id, same AS same_fields, docs AS documents FROM n WHERE rn = 1
