WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC) AS rn FROM order_docs),
v AS (SELECT id, count(DISTINCT lastModifiedDate) AS versions FROM order_docs GROUP BY 1)
SELECT r.id, r.status, r.shipmentPackageStatus AS shipment_status, epoch_ms(r.lastModifiedDate) AS last_modified,
       r.cargoTrackingNumber AS tracking_number, r.batch_id, v.versions
FROM r JOIN v USING (id) WHERE r.rn = 1
