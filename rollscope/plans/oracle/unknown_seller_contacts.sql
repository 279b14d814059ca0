-- unknown_seller_contacts: reference statement over views named after the raw tables.
WITH c AS (
  -- in-scope chats
  SELECT contact_id, seller_id, site, created_ts, CAST(created_ts AS DATE) AS day
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND CAST(created_ts AS DATE) >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
),
s AS (
  SELECT seller_id, site, bool_or(active_flag = 1) AS active,
    bool_or(active_flag = 1 AND sub_segment IS NOT NULL) AS active_tier
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' GROUP BY 1, 2
)
SELECT c.site, COUNT(DISTINCT c.contact_id) AS contacts,
  COUNT(DISTINCT CASE WHEN s.seller_id IS NULL THEN c.contact_id END) AS no_row,
  COUNT(DISTINCT CASE WHEN s.seller_id IS NOT NULL AND NOT s.active THEN c.contact_id END) AS inactive,
  COUNT(DISTINCT CASE WHEN s.active AND NOT s.active_tier THEN c.contact_id END) AS null_tier
FROM c LEFT JOIN s ON s.seller_id = c.seller_id AND s.site = c.site GROUP BY 1;
