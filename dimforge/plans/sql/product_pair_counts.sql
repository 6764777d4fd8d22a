WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1),
b AS (SELECT DISTINCT id, unnest(list_transform(lines, lambda x: x.productCode)) AS item FROM cur)
SELECT a.item AS product_a, c.item AS product_b, count(*) AS orders
FROM b a JOIN b c ON a.id = c.id AND a.item < c.item
WHERE a.item IS NOT NULL AND c.item IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 3
