WITH r AS (
  SELECT customerId, nullif(lower(trim(customerEmail)), '') AS e,
         regexp_replace(invoiceAddress.phone, '[^0-9]', '', 'g') AS digits,
         (tcIdentityNumber IS NOT NULL AND tcIdentityNumber <> '') AS has_national_id
  FROM order_docs
)
SELECT customerId, sha256(e) AS email_key,
       CASE WHEN length(digits) >= 4 THEN right(digits, 4) END AS phone_last4,
       has_national_id, count(*) AS documents
FROM r GROUP BY 1, 2, 3, 4
