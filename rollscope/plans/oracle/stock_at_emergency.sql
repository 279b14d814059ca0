-- stock_at_emergency: reference statement over views named after the raw tables.
WITH o AS (
  -- orders with the seller reference read as an integer
  SELECT *,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    CAST(requested_ts AS DATE) AS day
  FROM service_orders
), ko AS (
  -- distinct paper-roll orders of known sellers, marked when they are emergency agent orders
  SELECT DISTINCT order_id, seller_id, site, shipping_number,
    COALESCE(call_center = 'CX' AND request_type = 'EMERGENCY', false) AS emergency
  FROM o
  WHERE flow_type = 'PAPER_ROLL' AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND day >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), r AS (
  -- mean readable stock per shipping number
  SELECT shipping_number,
    AVG(CASE WHEN regexp_full_match(trim(stock_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(stock_pct) AS DOUBLE) END) AS stock
  FROM stock_readings GROUP BY 1
), tiers AS (
  -- distinct merged tiers of the active snapshot rows
  SELECT DISTINCT seller_id, site,
    CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS rtier
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), x AS (
  SELECT ko.emergency, r.stock, COALESCE(tiers.rtier, 'LOLO') AS tier
  FROM ko
  LEFT JOIN r ON r.shipping_number = ko.shipping_number
  LEFT JOIN tiers ON tiers.seller_id = ko.seller_id AND tiers.site = ko.site
)
SELECT tier AS sub_segment,
  COUNT(*) FILTER (WHERE emergency) AS emergency_orders,
  COUNT(stock) FILTER (WHERE emergency) AS emergency_read,
  AVG(stock) FILTER (WHERE emergency) AS emergency_avg_stock_pct,
  CAST(COUNT(*) FILTER (WHERE emergency AND stock < 20) AS DOUBLE) / NULLIF(COUNT(stock) FILTER (WHERE emergency), 0) * 100 AS emergency_low_stock_pct,
  COUNT(*) FILTER (WHERE NOT emergency) AS other_orders,
  COUNT(stock) FILTER (WHERE NOT emergency) AS other_read,
  AVG(stock) FILTER (WHERE NOT emergency) AS other_avg_stock_pct,
  CAST(COUNT(*) FILTER (WHERE NOT emergency AND stock < 20) AS DOUBLE) / NULLIF(COUNT(stock) FILTER (WHERE NOT emergency), 0) * 100 AS other_low_stock_pct
FROM x GROUP BY 1;
