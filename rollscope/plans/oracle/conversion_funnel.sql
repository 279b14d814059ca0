-- conversion_funnel: reference statement over views named after the raw tables.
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
), seg AS (
  SELECT * FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), ct AS (
  SELECT c.*, co.seller_id IS NOT NULL AS matched, COALESCE(seg.sub_segment, 'LOLO') AS tier, CASE COALESCE(seg.sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(seg.sub_segment, 'LOLO') END AS rtier
  FROM c
  LEFT JOIN co ON co.seller_id = c.seller_id AND co.site = c.site AND co.day = c.day
  LEFT JOIN seg ON seg.seller_id = c.seller_id AND seg.site = c.site
)
SELECT tier AS sub_segment, COUNT(DISTINCT contact_id) AS contacts,
  COUNT(DISTINCT CASE WHEN matched THEN contact_id END) AS converted
FROM ct GROUP BY 1;
