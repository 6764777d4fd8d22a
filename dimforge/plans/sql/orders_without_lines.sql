SELECT batch_id, id, lastModifiedDate,
       CASE WHEN lines IS NULL THEN 'null' ELSE 'empty' END AS state,
       min(status) AS status, count(*) AS copies
FROM order_docs
WHERE lines IS NULL OR len(lines) = 0
GROUP BY 1, 2, 3, 4
