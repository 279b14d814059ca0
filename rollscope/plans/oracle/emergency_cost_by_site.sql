-- emergency_cost_by_site: reference statement over views named after the raw tables.
WITH o AS (
  -- orders with the seller reference read as an integer
  SELECT *,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    CAST(requested_ts AS DATE) AS day
  FROM service_orders
), eo AS (
  SELECT * FROM o
  WHERE flow_type = 'PAPER_ROLL' AND call_center = 'CX' AND request_type = 'EMERGENCY'
    AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND day >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
)
SELECT site, strftime(requested_ts, '%Y-%m') AS month, COUNT(DISTINCT order_id) AS orders,
  COUNT(DISTINCT seller_id) AS sellers, CAST(COUNT(DISTINCT order_id) * 4.5 AS DOUBLE) AS cost_usd
FROM eo GROUP BY 1, 2;
