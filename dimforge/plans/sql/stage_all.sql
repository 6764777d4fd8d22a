WITH valid AS (
  SELECT * FROM order_docs
  WHERE lines IS NOT NULL AND packageHistories IS NOT NULL
    AND invoiceAddress IS NOT NULL AND shipmentAddress IS NOT NULL
    AND len(list_filter(lines, lambda x: x IS NULL)) = 0
    AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0
), batches AS (SELECT DISTINCT batch_id FROM order_docs),
hist AS (SELECT batch_id, id AS OrderId FROM (SELECT batch_id, id, unnest(packageHistories) AS h FROM valid)),
prod AS (SELECT batch_id FROM (SELECT batch_id, unnest(lines) AS line FROM valid)),
det AS (SELECT batch_id FROM (SELECT batch_id, unnest(line.discountDetails) AS d FROM (SELECT batch_id, unnest(lines) AS line FROM valid))),
addr AS (
  SELECT batch_id, invoiceAddress.id AS Id, id AS OrderId, 'invoiceAddress' AS t FROM valid
  UNION ALL SELECT batch_id, shipmentAddress.id, id, 'shipmentAddress' FROM valid
),
c AS (
  SELECT batch_id, 'Orders' AS table_name, count(*) AS n FROM valid GROUP BY 1
  UNION ALL SELECT batch_id, 'OrderLines', count(*) FROM det GROUP BY 1
  UNION ALL SELECT batch_id, 'Product', count(*) FROM prod GROUP BY 1
  UNION ALL SELECT batch_id, 'Customers', count(*) FROM valid GROUP BY 1
  UNION ALL SELECT batch_id, 'OrderPackageHistory', count(*) FROM hist GROUP BY 1
  UNION ALL SELECT batch_id, 'OrderAddress', count(*) FROM addr GROUP BY 1
  UNION ALL SELECT batch_id, 'Shipment', count(*) FROM valid GROUP BY 1
  UNION ALL SELECT batch_id, 'Quarantine', count(*) FROM order_docs
            WHERE NOT coalesce(lines IS NOT NULL AND packageHistories IS NOT NULL AND invoiceAddress IS NOT NULL
                      AND shipmentAddress IS NOT NULL AND len(list_filter(lines, lambda x: x IS NULL)) = 0
                      AND len(list_filter(packageHistories, lambda x: x IS NULL)) = 0, FALSE)
            GROUP BY 1
),
names(table_name) AS (VALUES ('Orders'), ('OrderLines'), ('Product'), ('Customers'), ('OrderPackageHistory'),
                             ('OrderAddress'), ('Shipment'), ('Quarantine'))
SELECT b.batch_id, n.table_name, coalesce(c.n, 0) AS rows_staged
FROM batches b CROSS JOIN names n LEFT JOIN c ON c.batch_id = b.batch_id AND c.table_name = n.table_name
