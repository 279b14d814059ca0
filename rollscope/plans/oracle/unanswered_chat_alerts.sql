-- unanswered_chat_alerts: chats whose day ended without a chat order, and the order that closed them.
WITH c AS (
  SELECT contact_id, seller_id, site, created_ts, CAST(created_ts AS DATE) AS day
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND CAST(created_ts AS DATE) >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts) = 1
), o AS (
  SELECT site, requested_ts, CAST(requested_ts AS DATE) AS day,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id
  FROM service_orders WHERE flow_type = 'PAPER_ROLL' AND call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND channel = 'CHAT'
)
SELECT contact_id, seller_id, site, created_ts,
  (SELECT min(requested_ts) FROM o WHERE o.seller_id = c.seller_id AND o.site = c.site AND o.day > c.day) AS closed_ts
FROM c
WHERE day < (SELECT max(CAST(requested_ts AS DATE)) FROM service_orders)
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.seller_id = c.seller_id AND o.site = c.site AND o.day = c.day);
