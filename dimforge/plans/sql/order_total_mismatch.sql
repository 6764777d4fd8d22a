WITH r AS (
  SELECT id, lastModifiedDate,
         CAST(totalPrice AS DECIMAL(18,2)) AS total_price,
         CAST(coalesce(list_sum(list_transform(lines, lambda x: coalesce(CAST(x.amount AS DECIMAL(18,2)), 0))), 0) AS DECIMAL(38,2)) AS line_sum,
         CAST(totalDiscount AS DECIMAL(18,2)) AS total_discount
  FROM order_docs WHERE lines IS NOT NULL
)
SELECT DISTINCT id, lastModifiedDate, total_price, line_sum, total_discount,
       CAST(total_price - (line_sum - total_discount) AS DECIMAL(38,2)) AS diff
FROM r
WHERE total_price IS NULL OR total_discount IS NULL OR abs(total_price - (line_sum - total_discount)) > 0.01
