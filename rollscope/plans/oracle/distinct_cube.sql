-- distinct_cube: distinct chats and sellers with every subtotal.
WITH c AS (
  SELECT contact_id, seller_id, site, created_ts, loaded_ts, CAST(created_ts AS DATE) AS day
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND CAST(created_ts AS DATE) >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), o AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    CAST(requested_ts AS DATE) AS day
  FROM service_orders WHERE flow_type = 'PAPER_ROLL'
), tier AS (
  SELECT DISTINCT seller_id, site,
    CASE WHEN t IN ('SMB1', 'SMB2', 'SMB3') THEN 'SMB' WHEN t IN ('LM1', 'LM2') THEN 'LM' WHEN t = 'SEM SEGMENTO' THEN 'LOLO' ELSE t END AS sub_segment
  FROM (SELECT seller_id, site, COALESCE(sub_segment, 'LOLO') AS t FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1)
), x AS (
  SELECT DISTINCT c.contact_id, c.seller_id, c.site, strftime(c.created_ts, '%Y-%m') AS month, COALESCE(t.sub_segment, 'LOLO') AS sub_segment,
    CASE WHEN o.order_id IS NULL THEN 'NONE' ELSE COALESCE(o.channel, 'UNKNOWN') END AS channel
  FROM c LEFT JOIN o ON o.seller_id = c.seller_id AND o.site = c.site AND o.day = c.day
  LEFT JOIN tier t ON t.seller_id = c.seller_id AND t.site = c.site
)
SELECT COALESCE(site, 'ALL') AS site, COALESCE(month, 'ALL') AS month, COALESCE(sub_segment, 'ALL') AS sub_segment, COALESCE(channel, 'ALL') AS channel,
  count(DISTINCT contact_id) AS contacts, count(DISTINCT seller_id) AS sellers
FROM x GROUP BY CUBE (site, month, sub_segment, channel);
