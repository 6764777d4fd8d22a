WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1),
s AS (
  SELECT warehouseId, orderDate,
         list_min(list_transform(list_filter(packageHistories, lambda h: h.status = 'Shipped'), lambda h: h.createdDate)) AS sh
  FROM cur
)
SELECT warehouseId, CAST(epoch_ms(sh) AS DATE) AS ship_day, count(*) AS orders,
       avg((sh - orderDate) / 3600000.0) AS avg_hours_to_ship
FROM s WHERE sh IS NOT NULL
GROUP BY 1, 2
