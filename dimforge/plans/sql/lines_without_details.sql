WITH l AS (SELECT id, lastModifiedDate, batch_id, unnest(lines) AS line FROM order_docs),
n AS (SELECT * FROM l WHERE line.discountDetails IS NULL OR len(line.discountDetails) = 0),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id, line.id ORDER BY lastModifiedDate DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY id, line.id) AS occ
  FROM n
)
SELECT id AS order_id, line.id AS line_id, line.productCode AS productCode, line.quantity AS quantity, occ AS occurrences
FROM r WHERE rn = 1
