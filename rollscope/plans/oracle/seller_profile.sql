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
paper AS (
  SELECT *, CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id
  FROM service_orders
  WHERE flow_type = 'PAPER_ROLL' AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND requested_ts >= DATE '2026-04-01'
),
chats AS (
  SELECT seller_id, site, contact_id,
    (seller_id, site, created_ts::DATE) IN (SELECT (seller_id, site, day) FROM ordered) AS converted,
    (seller_id, site, created_ts::DATE) IN (
      SELECT (seller_id, site, requested_ts::DATE) FROM paper
      WHERE seller_id IS NOT NULL AND (call_center = 'PROACTIVO_CX' OR (call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND coalesce(channel, '') = 'CHAT'))
    ) AS hit
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND created_ts >= DATE '2026-04-01' AND seller_id NOT IN (2990000007, 2990000013)
),
chat_counts AS (
  SELECT seller_id, site, count(DISTINCT contact_id) AS contacts, count(DISTINCT contact_id) FILTER (converted) AS converted,
    bool_or(hit) AS had_order, bool_or(NOT hit) AS had_no_order
  FROM chats GROUP BY ALL
),
order_counts AS (
  SELECT seller_id, site, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (channel = 'PORTAL') AS portal_orders,
    count(DISTINCT order_id) FILTER (call_center = 'CX' AND request_type = 'EMERGENCY') AS emergency_orders,
    count(DISTINCT order_id) FILTER (shipping_number IN (SELECT shipping_number FROM shipments WHERE upper(status) = 'DELIVERED')) AS delivered_orders
  FROM paper WHERE seller_id NOT IN (2990000007, 2990000013) GROUP BY ALL
),
volumes AS (
  SELECT seller_id, sum(amount_usd) FILTER (approved_ts < DATE '2026-05-01') AS april_usd, sum(amount_usd) FILTER (approved_ts >= DATE '2026-05-01') AS may_usd
  FROM payments WHERE approved_ts >= DATE '2026-04-01' AND approved_ts < DATE '2026-06-01' GROUP BY seller_id
),
one_tier AS (SELECT seller_id, site, min(tier) AS tier FROM tiers GROUP BY ALL)
SELECT seller_id, site, coalesce(tier, 'LOLO') AS sub_segment, coalesce(contacts, 0) AS contacts, coalesce(converted, 0) AS converted,
  coalesce(had_order, false) AS had_order, coalesce(had_no_order, false) AS had_no_order, coalesce(orders, 0) AS orders,
  coalesce(portal_orders, 0) AS portal_orders, coalesce(emergency_orders, 0) AS emergency_orders, coalesce(delivered_orders, 0) AS delivered_orders,
  coalesce(emergency_orders, 0) * 4.5 AS emergency_cost_usd, april_usd, may_usd, coalesce(tier, 'LOLO') NOT IN ('HILO', 'LOLO', 'MILO') AS keeps_emergency
FROM chat_counts FULL JOIN order_counts USING (seller_id, site)
LEFT JOIN one_tier USING (seller_id, site) LEFT JOIN volumes USING (seller_id)
