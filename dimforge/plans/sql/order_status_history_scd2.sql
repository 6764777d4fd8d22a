WITH v AS (SELECT DISTINCT ON (batch_id, id, lastModifiedDate) id, lastModifiedDate, batch_id, status FROM order_docs),
c AS (
  SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY id ORDER BY lastModifiedDate, batch_id)
), s AS (SELECT * FROM c WHERE n = 1 OR prev IS DISTINCT FROM status),
p AS (SELECT *, lead(lastModifiedDate) OVER (PARTITION BY id ORDER BY lastModifiedDate, batch_id) AS nxt FROM s)
SELECT id, status, epoch_ms(lastModifiedDate) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current FROM p
