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
volumes AS (
  SELECT seller_id, coalesce(sum(amount_usd) FILTER (approved_ts < DATE '2026-04-01'), 0) AS march,
    coalesce(sum(amount_usd) FILTER (approved_ts >= DATE '2026-05-01'), 0)
      - coalesce(sum(amount_usd) FILTER (approved_ts >= DATE '2026-04-01' AND approved_ts < DATE '2026-05-01'), 0) AS change
  FROM payments WHERE approved_ts >= DATE '2026-03-01' AND approved_ts < DATE '2026-06-01' GROUP BY seller_id
),
members AS (
  SELECT c.seller_id, site, sub_segment, bool_and(converted) AS control, coalesce(any_value(march), 0) AS march, coalesce(any_value(change), 0) AS change
  FROM chats c LEFT JOIN volumes v ON v.seller_id = c.seller_id
  WHERE day < DATE '2026-05-01' GROUP BY ALL
),
pairs AS (
  SELECT b.seller_id, b.site, b.sub_segment, b.change, c.seller_id AS control, c.change AS control_change
  FROM members b LEFT JOIN members c ON c.control AND c.site = b.site AND c.sub_segment = b.sub_segment
  WHERE NOT b.control
  QUALIFY row_number() OVER (PARTITION BY b.seller_id, b.site, b.sub_segment ORDER BY abs(b.march - c.march), c.seller_id) = 1
)
SELECT sub_segment, count(*) AS blocked, count(control) AS matched, count(DISTINCT (control, site)) FILTER (control IS NOT NULL) AS controls,
  avg(change) FILTER (control IS NOT NULL) AS blocked_change_usd, avg(control_change) AS control_change_usd,
  avg(change) FILTER (control IS NOT NULL) - avg(control_change) AS effect_usd
FROM pairs GROUP BY sub_segment
