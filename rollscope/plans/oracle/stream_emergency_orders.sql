-- stream_emergency_orders: reference statement over views named after the raw tables.
SELECT CAST(requested_ts AS DATE) AS day, site, COUNT(DISTINCT order_id) AS orders,
  CAST(COUNT(DISTINCT order_id) * 4.5 AS DOUBLE) AS cost_usd
FROM service_orders
WHERE flow_type = 'PAPER_ROLL' AND call_center = 'CX' AND request_type = 'EMERGENCY'
  AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND CAST(requested_ts AS DATE) >= DATE '2026-04-01'
GROUP BY 1, 2;
