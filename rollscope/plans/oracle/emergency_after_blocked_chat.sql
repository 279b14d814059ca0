-- emergency_after_blocked_chat: reference statement over views named after the raw tables.
WITH c AS (
  -- in-scope chats
  SELECT contact_id, seller_id, site, created_ts, CAST(created_ts AS DATE) AS day
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND CAST(created_ts AS DATE) >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), o AS (
  -- orders with the seller reference read as an integer
  SELECT *,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    CAST(requested_ts AS DATE) AS day
  FROM service_orders
), co AS (
  SELECT * FROM o WHERE flow_type = 'PAPER_ROLL' AND call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND channel = 'CHAT'
), blocked AS (
  -- seller days with an in-scope chat and no same-day chat order
  SELECT DISTINCT c.seller_id, c.site, c.day FROM c
  WHERE NOT EXISTS (SELECT 1 FROM co WHERE co.seller_id = c.seller_id AND co.site = c.site AND co.day = c.day)
), eo AS (
  SELECT DISTINCT order_id, seller_id, site, requested_ts, day FROM o
  WHERE flow_type = 'PAPER_ROLL' AND call_center = 'CX' AND request_type = 'EMERGENCY'
    AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND day >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), x AS (
  SELECT eo.seller_id, eo.site,
    EXISTS (SELECT 1 FROM blocked b WHERE b.seller_id = eo.seller_id AND b.site = eo.site AND b.day BETWEEN eo.day - 3 AND eo.day) AS after_blocked
  FROM eo
), tiers AS (
  -- distinct merged tiers of the active snapshot rows
  SELECT DISTINCT seller_id, site,
    CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS rtier
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), y AS (
  SELECT COALESCE(tiers.rtier, 'LOLO') AS tier, x.after_blocked
  FROM x LEFT JOIN tiers ON tiers.seller_id = x.seller_id AND tiers.site = x.site
)
SELECT tier AS sub_segment, COUNT(*) AS emergency_orders,
  COUNT(*) FILTER (WHERE after_blocked) AS after_blocked_chat,
  CAST(COUNT(*) FILTER (WHERE after_blocked) AS DOUBLE) / COUNT(*) * 100 AS after_blocked_pct,
  COUNT(*) FILTER (WHERE after_blocked) * 4.5 AS after_blocked_cost_usd
FROM y GROUP BY 1;
