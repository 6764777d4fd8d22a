WITH g AS (SELECT *, count(*) AS copies FROM order_docs GROUP BY ALL)
SELECT batch_id, id, lastModifiedDate, copies FROM g WHERE copies > 1
