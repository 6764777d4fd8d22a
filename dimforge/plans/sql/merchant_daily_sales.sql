WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1),
l AS (SELECT orderDate, unnest(lines) AS line FROM cur)
SELECT line.merchantId AS merchantId,
       CAST(epoch_ms(orderDate) AS DATE) AS order_day,
       line.currencyCode AS currency_code,
       count(*) AS lines,
       sum(line.quantity) AS units,
       CAST(sum(CAST(line.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS amount,
       CAST(sum(CAST(line.discount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS discount
FROM l
GROUP BY 1, 2, 3
