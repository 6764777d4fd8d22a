WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1)
SELECT CAST(coalesce(len(lines), 0) AS INTEGER) AS line_count,
       count(*) AS orders,
       coalesce(sum((SELECT sum(x.quantity) FROM (SELECT unnest(lines) AS x))), 0) AS units,
       CAST(sum(CAST(totalPrice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_price
FROM cur
GROUP BY 1
