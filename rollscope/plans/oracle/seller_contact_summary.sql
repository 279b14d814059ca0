-- seller_contact_summary: reference statement over views named after the raw tables.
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
k AS (SELECT DISTINCT seller_id, site, day FROM co),
x AS (SELECT c.*, k.seller_id IS NOT NULL AS matched FROM c LEFT JOIN k ON k.seller_id = c.seller_id AND k.site = c.site AND k.day = c.day)
SELECT seller_id, site, COUNT(DISTINCT contact_id) AS contacts,
  COUNT(DISTINCT CASE WHEN matched THEN contact_id END) AS converted,
  COUNT(DISTINCT day) AS contact_days, COUNT(DISTINCT CASE WHEN NOT matched THEN day END) AS blocked_days,
  MIN(created_ts) AS first_contact_ts, MAX(created_ts) AS last_contact_ts
FROM x GROUP BY 1, 2;
