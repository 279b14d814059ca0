WITH ordered AS (
  SELECT DISTINCT try_cast(trim(seller_ref) AS BIGINT) AS seller_id, site, requested_ts::DATE AS day
  FROM service_orders
  WHERE flow_type = 'PAPER_ROLL' AND call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND channel = 'CHAT'
    AND regexp_full_match(trim(seller_ref), '[+-]?[0-9]+')
),
tiers AS (
  SELECT DISTINCT seller_id, site, CASE
      WHEN sub_segment IN ('SMB1', 'SMB2', 'SMB3') THEN 'SMB' WHEN sub_segment IN ('LM1', 'LM2') THEN 'LM'
      WHEN sub_segment IS NULL OR sub_segment = 'SEM SEGMENTO' THEN 'LOLO' ELSE sub_segment END AS tier
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
),
chats AS (
  SELECT DISTINCT c.seller_id, c.site, c.created_ts::DATE AS day, o.day IS NOT NULL AS converted, coalesce(tier, 'LOLO') AS sub_segment
  FROM contacts c
  LEFT JOIN ordered o ON o.seller_id = c.seller_id AND o.site = c.site AND o.day = c.created_ts::DATE
  LEFT JOIN tiers t ON t.seller_id = c.seller_id AND t.site = c.site
  WHERE c.site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND created_ts >= DATE '2026-04-01' AND c.seller_id NOT IN (2990000007, 2990000013)
),
daily AS (
  SELECT seller_id, approved_ts::DATE AS day, sum(amount_usd) AS usd FROM payments GROUP BY ALL
),
offsets AS (SELECT unnest(range(-14, 15))::INT AS day_offset)
SELECT sub_segment, CASE WHEN converted THEN 'converted' ELSE 'blocked' END AS outcome, day_offset, count(*) AS chat_days,
  coalesce(sum(usd), 0) AS volume_usd, coalesce(sum(usd), 0)::DOUBLE / count(*) AS mean_usd
FROM chats CROSS JOIN offsets
LEFT JOIN daily ON daily.seller_id = chats.seller_id AND daily.day = chats.day + day_offset
GROUP BY ALL
