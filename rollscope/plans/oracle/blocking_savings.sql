-- blocking_savings: reference statement over views named after the raw tables.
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
), ec AS (
  SELECT COALESCE(seg.sub_segment, 'LOLO') AS tier, CASE COALESCE(seg.sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(seg.sub_segment, 'LOLO') END AS rtier, eo.order_id, eo.requested_ts
  FROM eo LEFT JOIN seg ON seg.seller_id = eo.seller_id AND seg.site = eo.site
), rc AS (SELECT rtier, COUNT(order_id) * 4.5 AS cost FROM ec GROUP BY rtier),
tot AS (
  SELECT COALESCE(SUM(cost), 0) AS total, COALESCE(SUM(CASE WHEN rtier IN ('HILO', 'LOLO', 'MILO') THEN cost END), 0) AS selected
  FROM rc
),
s AS (SELECT CAST(total AS DOUBLE) AS total, COALESCE(CAST(selected AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0), 0) AS share FROM tot)
SELECT ROUND(share * (total + total / 2.1 * 7), 2) AS full_period_usd, ROUND(share * (total / 2.1 * 7), 2) AS forward_usd FROM s;
