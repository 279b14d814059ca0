-- seller_contact_frequency: reference statement over views named after the raw tables.
WITH c AS (
  -- in-scope chats
  SELECT contact_id, seller_id, site, created_ts
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND CAST(created_ts AS DATE) >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), per_seller AS (
  SELECT seller_id, site, strftime(created_ts, '%Y-%m') AS month, COUNT(DISTINCT contact_id) AS chats
  FROM c GROUP BY 1, 2, 3
), tiers AS (
  -- distinct merged tiers of the active snapshot rows
  SELECT DISTINCT seller_id, site,
    CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS rtier
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), x AS (
  SELECT per_seller.*, COALESCE(tiers.rtier, 'LOLO') AS tier
  FROM per_seller LEFT JOIN tiers ON tiers.seller_id = per_seller.seller_id AND tiers.site = per_seller.site
)
SELECT month, tier AS sub_segment, COUNT(*) AS contacting_sellers, SUM(chats) AS chats,
  CAST(SUM(chats) AS DOUBLE) / COUNT(*) AS chats_per_seller,
  COUNT(*) FILTER (WHERE chats >= 3) AS repeat_sellers,
  CAST(COUNT(*) FILTER (WHERE chats >= 3) AS DOUBLE) / COUNT(*) * 100 AS repeat_seller_pct,
  MAX(chats) AS max_chats
FROM x GROUP BY 1, 2;
