-- emergency_repeat_sellers: reference statement over views named after the raw tables.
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
), seg AS (
  SELECT * FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
),
t AS (SELECT seller_id, site, MIN(CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END) AS tier FROM seg GROUP BY 1, 2)
SELECT eo.seller_id, MIN(COALESCE(t.tier, 'LOLO')) AS sub_segment, COUNT(DISTINCT eo.order_id) AS orders,
  CAST(COUNT(DISTINCT eo.order_id) * 4.5 AS DOUBLE) AS cost_usd, COUNT(DISTINCT eo.site) AS sites
FROM eo LEFT JOIN t ON t.seller_id = eo.seller_id AND t.site = eo.site
GROUP BY 1 HAVING COUNT(DISTINCT eo.order_id) >= 2;
