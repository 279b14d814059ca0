-- order_attribution: reference statement over views named after the raw tables.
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
)
SELECT co.order_id, COUNT(DISTINCT c.contact_id) AS contacts, COUNT(DISTINCT c.contact_id) > 0 AS attributed
FROM co LEFT JOIN c ON c.seller_id = co.seller_id AND c.site = co.site AND c.day = co.day
WHERE co.site IN ('MLB', 'MLA', 'MLM', 'MLC') AND co.day >= DATE '2026-04-01'
GROUP BY 1;
