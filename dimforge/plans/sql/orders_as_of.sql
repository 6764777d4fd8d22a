WITH s AS (SELECT * FROM order_docs WHERE received_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
v AS (SELECT id, count(DISTINCT lastModifiedDate) AS versions_seen FROM s GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, received_at DESC, batch_id DESC) AS rn FROM s)
SELECT r.id, r.status, epoch_ms(r.lastModifiedDate) AS last_modified, epoch_ms(r.orderDate) AS order_date,
       CAST(r.totalPrice AS DECIMAL(18,2)) AS total_price, v.versions_seen
FROM r JOIN v USING (id) WHERE r.rn = 1
