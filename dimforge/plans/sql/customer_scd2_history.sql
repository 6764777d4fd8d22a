WITH v AS (
  SELECT DISTINCT ON (batch_id, id, lastModifiedDate) customerId, lastModifiedDate, batch_id, id,
         customerFirstName AS first_name, customerLastName AS last_name, customerEmail AS email,
         invoiceAddress.phone AS phone, tcIdentityNumber AS tc_identity_number, taxNumber AS tax_number
  FROM order_docs
), c AS (
  SELECT *, lag(struct_pack(first_name, last_name, email, phone, tc_identity_number, tax_number)) OVER w AS prev,
         row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY customerId ORDER BY lastModifiedDate, batch_id, id)
), s AS (
  SELECT * FROM c
  WHERE n = 1 OR prev IS DISTINCT FROM struct_pack(first_name, last_name, email, phone, tc_identity_number, tax_number)
), p AS (SELECT *, lead(lastModifiedDate) OVER (PARTITION BY customerId ORDER BY lastModifiedDate, batch_id, id) AS nxt FROM s)
SELECT customerId, first_name, last_name, email, phone, tc_identity_number, tax_number,
       epoch_ms(lastModifiedDate) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM p
