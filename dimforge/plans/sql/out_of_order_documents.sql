WITH v AS (SELECT DISTINCT batch_id, id, lastModifiedDate FROM order_docs)
SELECT a.batch_id, a.id, a.lastModifiedDate, max(b.lastModifiedDate) AS newer_seen,
       max(b.lastModifiedDate) - a.lastModifiedDate AS behind_ms
FROM v a JOIN v b ON a.id = b.id AND b.batch_id < a.batch_id
GROUP BY 1, 2, 3
HAVING max(b.lastModifiedDate) > a.lastModifiedDate
