WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastModifiedDate DESC, batch_id DESC, received_at DESC) AS rn
  FROM order_docs
), cur AS (SELECT * FROM ranked WHERE rn = 1),
l AS (SELECT id, unnest(lines) AS line FROM cur)
SELECT line.salesCampaignId AS salesCampaignId,
       count(DISTINCT id) AS orders,
       count(*) AS lines,
       sum(line.quantity) AS units,
       CAST(sum(CAST(line.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(coalesce(list_sum(list_transform(
           list_filter(line.discountDetails, lambda d: d.lineItemDiscount IS NOT NULL),
           lambda d: CAST(d.lineItemDiscount AS DECIMAL(18,2)))), 0)), 0) AS DECIMAL(38,2)) AS detail_discount
FROM l
GROUP BY 1
