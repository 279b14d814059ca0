-- next_day_orders: reference statement over views named after the raw tables.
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
),
sc AS (SELECT * FROM co WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND day >= DATE '2026-04-01' AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)),
k AS (SELECT DISTINCT seller_id, site, day FROM sc),
b AS (SELECT c.* FROM c LEFT JOIN k ON k.seller_id = c.seller_id AND k.site = c.site AND k.day = c.day WHERE k.seller_id IS NULL),
x AS (
  SELECT b.contact_id, b.seller_id, b.site, bool_or(sc.order_id IS NOT NULL) AS nd,
    bool_or(sc.requested_ts <= b.created_ts + INTERVAL 6 HOUR) AS w6
  FROM b LEFT JOIN sc ON sc.seller_id = b.seller_id AND sc.site = b.site AND sc.day = b.day + INTERVAL 1 DAY
  GROUP BY 1, 2, 3
)
SELECT COALESCE(seg.sub_segment, 'LOLO') AS sub_segment, COUNT(DISTINCT x.contact_id) AS blocked,
  COUNT(DISTINCT CASE WHEN nd THEN x.contact_id END) AS next_day, COUNT(DISTINCT CASE WHEN w6 THEN x.contact_id END) AS within_6h
FROM x LEFT JOIN seg ON seg.seller_id = x.seller_id AND seg.site = x.site GROUP BY 1;
