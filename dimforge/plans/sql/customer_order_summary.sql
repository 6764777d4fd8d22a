WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1)
SELECT customerId,
       count(*) AS orders,
       epoch_ms(min(orderDate)) AS first_order_at,
       epoch_ms(max(orderDate)) AS last_order_at,
       coalesce(CAST(sum(CAST(totalPrice AS DECIMAL(18,2))) FILTER (WHERE status IS DISTINCT FROM 'Cancelled') AS DECIMAL(38,2)), 0) AS total_spent,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM cur
GROUP BY 1
