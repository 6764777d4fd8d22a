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
