-- outcome_counts_by_tier: reference statement over views named after the raw tables.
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
), seg AS (
  SELECT * FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
),
q AS (
  SELECT * FROM o WHERE flow_type = 'PAPER_ROLL'
    AND ((call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND channel = 'CHAT') OR call_center = 'PROACTIVO_CX')
),
r AS (
  SELECT DISTINCT c.seller_id, c.site, COALESCE(seg.sub_segment, 'LOLO') AS sub_segment,
    q.seller_id IS NOT NULL AS ordered
  FROM c LEFT JOIN q ON q.seller_id = c.seller_id AND q.site = c.site AND q.day = c.day
  LEFT JOIN seg ON seg.seller_id = c.seller_id AND seg.site = c.site
),
g AS (SELECT sub_segment, seller_id, site, bool_or(ordered) AS o, bool_or(NOT ordered) AS b FROM r GROUP BY 1, 2, 3)
SELECT sub_segment, COUNT(*) FILTER (WHERE o AND NOT b) AS ordered_only, COUNT(*) FILTER (WHERE b AND NOT o) AS blocked_only,
  COUNT(*) FILTER (WHERE o AND b) AS both
FROM g GROUP BY 1;
