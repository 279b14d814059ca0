-- contact_outcomes: reference statement over views named after the raw tables.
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
),
po AS (SELECT * FROM o WHERE flow_type = 'PAPER_ROLL' AND call_center = 'PROACTIVO_CX'),
x AS (
  SELECT c.contact_id, co.order_id, upper(shp.status) = 'DELIVERED' AS deliv
  FROM c LEFT JOIN co ON co.seller_id = c.seller_id AND co.site = c.site AND co.day = c.day
  LEFT JOIN shipments shp ON shp.shipping_number = co.shipping_number
),
y AS (
  SELECT DISTINCT c.contact_id FROM c JOIN po ON po.seller_id = c.seller_id AND po.site = c.site AND po.day = c.day
)
SELECT x.contact_id, COUNT(x.order_id) > 0 AS chat_order, bool_or(y.contact_id IS NOT NULL) AS proactive_order,
  COALESCE(bool_or(deliv), false) AS delivered, COUNT(DISTINCT x.order_id) AS same_day_orders
FROM x LEFT JOIN y ON y.contact_id = x.contact_id GROUP BY 1;
