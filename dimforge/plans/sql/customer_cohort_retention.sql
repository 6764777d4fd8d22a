WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1),
m AS (SELECT DISTINCT customerId, CAST(date_trunc('month', epoch_ms(orderDate)) AS DATE) AS month FROM cur),
f AS (SELECT customerId, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS n FROM f GROUP BY 1)
SELECT f.cohort AS cohort_month,
       CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS month_offset,
       s.n AS cohort_size,
       count(*) AS active
FROM m JOIN f USING (customerId) JOIN s ON s.cohort = f.cohort
GROUP BY 1, 2, 3
