WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1),
n AS (SELECT count(*) AS total FROM cur),
m AS (SELECT greatest(5, ceil(0.0005 * total)) AS ms FROM n),
b AS (
  SELECT DISTINCT id, item FROM (SELECT id, unnest(list_transform(lines, lambda x: x.productCode)) AS item FROM cur)
  WHERE item IS NOT NULL
),
s1 AS (SELECT [item] AS items, count(*) AS orders FROM b GROUP BY item),
s2 AS (
  SELECT [x.item, y.item] AS items, count(*) AS orders
  FROM b x JOIN b y ON x.id = y.id AND x.item < y.item GROUP BY x.item, y.item
),
f1 AS (SELECT items[1] AS item FROM s1, m WHERE orders >= ms),
b3 AS (SELECT b.* FROM b JOIN f1 USING (item)),
s3 AS (
  SELECT [x.item, y.item, z.item] AS items, count(*) AS orders
  FROM b3 x JOIN b3 y ON x.id = y.id AND x.item < y.item JOIN b3 z ON z.id = x.id AND y.item < z.item
  GROUP BY x.item, y.item, z.item
),
u AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(len(items) AS INTEGER) AS size, orders, orders / (SELECT total FROM n) AS support
FROM u, m WHERE orders >= ms
