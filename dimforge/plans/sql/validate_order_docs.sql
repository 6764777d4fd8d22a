WITH v AS (
  SELECT batch_id, id, lastModifiedDate,
         unnest(list_filter([
           CASE WHEN lines IS NULL THEN 'lines' END,
           CASE WHEN packageHistories IS NULL THEN 'packageHistories' END,
           CASE WHEN invoiceAddress IS NULL THEN 'invoiceAddress' END,
           CASE WHEN shipmentAddress IS NULL THEN 'shipmentAddress' END,
           CASE WHEN len(list_filter(lines, lambda x: x IS NULL)) > 0 THEN 'lines[]' END,
           CASE WHEN len(list_filter(packageHistories, lambda x: x IS NULL)) > 0 THEN 'packageHistories[]' END
         ], lambda p: p IS NOT NULL)) AS path
  FROM order_docs
)
SELECT batch_id, id, lastModifiedDate, path, count(*) AS copies FROM v GROUP BY 1, 2, 3, 4
