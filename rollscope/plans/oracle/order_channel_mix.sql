-- order_channel_mix: reference statement over views named after the raw tables.
WITH o AS (
  SELECT * FROM service_orders WHERE flow_type = 'PAPER_ROLL' AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND CAST(requested_ts AS DATE) >= DATE '2026-04-01'
),
m AS (SELECT strftime(requested_ts, '%Y-%m') AS month, COUNT(DISTINCT order_id) AS n FROM o GROUP BY 1)
SELECT strftime(o.requested_ts, '%Y-%m') AS month, o.channel, o.call_center, COUNT(DISTINCT o.order_id) AS orders,
  COUNT(DISTINCT CASE WHEN o.request_type = 'EMERGENCY' THEN o.order_id END) AS emergency,
  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) / ANY_VALUE(m.n) * 100 AS share_pct
FROM o JOIN m ON m.month = strftime(o.requested_ts, '%Y-%m')
GROUP BY 1, 2, 3;
