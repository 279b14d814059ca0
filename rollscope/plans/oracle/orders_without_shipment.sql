-- orders_without_shipment: reference statement over views named after the raw tables.
WITH s AS (SELECT DISTINCT shipping_number FROM shipments)
SELECT o.channel, COUNT(DISTINCT o.order_id) AS orders,
  COUNT(DISTINCT CASE WHEN o.shipping_number IS NULL THEN o.order_id END) AS no_number,
  COUNT(DISTINCT CASE WHEN o.shipping_number IS NOT NULL AND s.shipping_number IS NULL THEN o.order_id END) AS no_shipment
FROM service_orders o LEFT JOIN s ON s.shipping_number = o.shipping_number
WHERE o.flow_type = 'PAPER_ROLL' AND o.site IN ('MLB', 'MLA', 'MLM', 'MLC') AND CAST(o.requested_ts AS DATE) >= DATE '2026-04-01'
GROUP BY 1;
