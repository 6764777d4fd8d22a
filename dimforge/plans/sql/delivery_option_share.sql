WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1)
SELECT CAST(date_trunc('month', epoch_ms(orderDate)) AS DATE) AS month,
       count(*) AS orders,
       avg(CASE WHEN fastDelivery THEN 1.0 ELSE 0.0 END) AS fast_share,
       avg(CASE WHEN giftBoxRequested THEN 1.0 ELSE 0.0 END) AS gift_share,
       avg(CASE WHEN commercial THEN 1.0 ELSE 0.0 END) AS commercial_share
FROM cur
GROUP BY 1
