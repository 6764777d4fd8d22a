WITH v AS (SELECT DISTINCT ON (batch_id, id, lastModifiedDate) id, lastModifiedDate, batch_id, cargoTrackingNumber FROM order_docs),
t AS (SELECT * FROM v WHERE cargoTrackingNumber IS NOT NULL),
p AS (
  SELECT id, lastModifiedDate, cargoTrackingNumber AS new_number,
         lag(cargoTrackingNumber) OVER (PARTITION BY id ORDER BY lastModifiedDate, batch_id) AS old_number
  FROM t
)
SELECT id, old_number, new_number, epoch_ms(lastModifiedDate) AS changed_at
FROM p WHERE old_number IS NOT NULL AND old_number <> new_number
