WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1)
SELECT CAST(epoch_ms(orderDate) AS DATE) AS order_day,
       currencyCode AS currency_code,
       count(*) AS orders,
       CAST(sum(CAST(totalPrice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_price,
       CAST(sum(CAST(totalDiscount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_discount,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_orders
FROM cur
GROUP BY 1, 2
