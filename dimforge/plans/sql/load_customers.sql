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
