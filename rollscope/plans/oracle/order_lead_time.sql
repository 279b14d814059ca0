-- order_lead_time: reference statement over views named after the raw tables.
WITH c AS (
  -- in-scope chats, one per chat id, seller and site, at the earliest opening time
  SELECT contact_id, seller_id, site, MIN(created_ts) AS created_ts
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND CAST(created_ts AS DATE) >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
  GROUP BY 1, 2, 3
), o AS (
  -- orders with the seller reference read as an integer
  SELECT *,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    CAST(requested_ts AS DATE) AS day
  FROM service_orders
), co AS (
  SELECT * FROM o WHERE flow_type = 'PAPER_ROLL' AND call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND channel = 'CHAT'
), pairs AS (
  -- every chat with every chat order of its seller, site and day, reduced to the first and last order
  SELECT c.contact_id, c.seller_id, c.site, c.created_ts,
    MIN(co.requested_ts) AS first_order_ts, MAX(co.requested_ts) AS last_order_ts
  FROM c JOIN co ON co.seller_id = c.seller_id AND co.site = c.site AND co.day = CAST(c.created_ts AS DATE)
  GROUP BY 1, 2, 3, 4
), tiers AS (
  -- distinct merged tiers of the active snapshot rows
  SELECT DISTINCT seller_id, site,
    CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS rtier
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), x AS (
  SELECT COALESCE(tiers.rtier, 'LOLO') AS tier,
    first_order_ts >= created_ts AS after_only,
    last_order_ts < created_ts AS before_only,
    CASE WHEN first_order_ts >= created_ts THEN (epoch_us(first_order_ts) - epoch_us(created_ts)) // 60000000 END AS lead_min
  FROM pairs LEFT JOIN tiers ON tiers.seller_id = pairs.seller_id AND tiers.site = pairs.site
)
SELECT tier AS sub_segment, COUNT(*) AS converted_contacts,
  COUNT(*) FILTER (WHERE after_only) AS after_only,
  COUNT(*) FILTER (WHERE before_only) AS before_only,
  COUNT(*) FILTER (WHERE NOT after_only AND NOT before_only) AS both_sides,
  CAST(COUNT(*) FILTER (WHERE after_only) AS DOUBLE) / COUNT(*) * 100 AS after_only_pct,
  quantile_cont(lead_min, 0.5) AS median_lead_min,
  quantile_cont(lead_min, 0.9) AS p90_lead_min
FROM x GROUP BY 1;
