WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
),
a AS (
  SELECT batch_id, id, customerId, 'invoiceAddress' AS tag, invoiceAddress AS ad FROM valid
  UNION ALL
  SELECT batch_id, id, customerId, 'shipmentAddress' AS tag, shipmentAddress AS ad FROM valid
)
SELECT batch_id, ad.id AS Id, id AS OrderId, customerId AS CustomerId, tag AS OrderAddressType,
       ad.company AS Company, ad.address1 AS Address1, ad.address2 AS Address2, ad.cityCode AS CityCode,
       ad.city AS City, ad.districtId AS DistrictId, ad.district AS District, ad.postalCode AS PostalCode,
       ad.countryCode AS CountryCode, ad.fullAddress AS FullAddress, ad.neighborhoodId AS NeighborhoodId,
       ad.neighborhood AS Neighborhood
FROM a
