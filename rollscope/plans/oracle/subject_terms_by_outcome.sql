-- subject_terms_by_outcome: reference statement over views named after the raw tables.
WITH c AS (
  SELECT contact_id, seller_id, site, CAST(created_ts AS DATE) AS day, subject
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND created_ts >= '2026-04-01' AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), o AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    site, CAST(requested_ts AS DATE) AS day
  FROM service_orders WHERE flow_type = 'PAPER_ROLL' AND call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND channel = 'CHAT'
), ct AS (
  SELECT c.*, o.day IS NOT NULL AS matched FROM c LEFT JOIN o USING (seller_id, site, day)
), chats AS (
  SELECT contact_id, bool_or(matched) AS matched FROM ct GROUP BY ALL
), words AS (
  SELECT DISTINCT contact_id, lower(unnest(regexp_extract_all(subject, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM ct
), totals AS (
  SELECT COUNT(*) FILTER (NOT matched) AS b, COUNT(*) FILTER (matched) AS c FROM chats WHERE contact_id IN (SELECT contact_id FROM words)
), n AS (
  SELECT word, COUNT(*) FILTER (NOT matched) AS blocked, COUNT(*) FILTER (matched) AS converted FROM words JOIN chats USING (contact_id) GROUP BY ALL
)
SELECT word, blocked, converted, ln((blocked + 0.5) / (b - blocked + 0.5)) - ln((converted + 0.5) / (c - converted + 0.5)) AS log_odds
FROM n, totals;
