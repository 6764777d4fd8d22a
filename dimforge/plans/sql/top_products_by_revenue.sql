WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1),
p AS (
  SELECT currencyCode AS cc, line.productCode AS pc,
         sum(CAST(line.amount AS DECIMAL(18,2))) AS rev, sum(line.quantity) AS units
  FROM (SELECT currencyCode, unnest(lines) AS line FROM cur)
  WHERE line.productCode IS NOT NULL
  GROUP BY 1, 2
)
SELECT cc AS currency_code, CAST(rn AS INTEGER) AS rank, pc AS productCode,
       CAST(rev AS DECIMAL(38,2)) AS revenue, units
FROM (SELECT *, row_number() OVER (PARTITION BY cc ORDER BY rev DESC NULLS LAST, pc ASC) AS rn FROM p)
WHERE rn <= 10
