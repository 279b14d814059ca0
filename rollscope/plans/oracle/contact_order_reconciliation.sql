-- contact_order_reconciliation: reference statement over views named after the raw tables.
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
sc AS (SELECT * FROM co WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND day >= DATE '2026-04-01' AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)),
k AS (SELECT DISTINCT seller_id, site, day FROM sc),
conv AS (
  SELECT strftime(c.created_ts, '%Y-%m') AS month, COUNT(DISTINCT c.contact_id) AS converted_contacts
  FROM c JOIN k ON k.seller_id = c.seller_id AND k.site = c.site AND k.day = c.day GROUP BY 1
),
ck AS (SELECT DISTINCT seller_id, site, day FROM c),
pl AS (
  SELECT strftime(sc.requested_ts, '%Y-%m') AS month, COUNT(DISTINCT sc.order_id) AS chat_orders,
    COUNT(DISTINCT CASE WHEN ck.seller_id IS NULL THEN sc.order_id END) AS unmatched_orders
  FROM sc LEFT JOIN ck ON ck.seller_id = sc.seller_id AND ck.site = sc.site AND ck.day = sc.day GROUP BY 1
)
SELECT COALESCE(conv.month, pl.month) AS month, CAST(COALESCE(converted_contacts, 0) AS BIGINT) AS converted_contacts,
  CAST(COALESCE(chat_orders, 0) AS BIGINT) AS chat_orders, CAST(COALESCE(unmatched_orders, 0) AS BIGINT) AS unmatched_orders
FROM conv FULL JOIN pl ON pl.month = conv.month;
