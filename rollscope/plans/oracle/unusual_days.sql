-- unusual_days: reference statement over views named after the raw tables.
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
), d AS (
  SELECT site, day, COUNT(DISTINCT contact_id) AS contacts, COUNT(DISTINCT contact_id) FILTER (matched) AS converted FROM ct GROUP BY ALL
), e AS (
  SELECT *, CAST(converted AS DOUBLE) / contacts * 100 AS conversion_pct, dayofweek(day) AS weekday FROM d
), level AS (
  SELECT site, weekday, median(conversion_pct) AS expected_pct FROM e GROUP BY ALL
), spread AS (
  SELECT site, median(abs(conversion_pct - expected_pct)) AS spread_pct FROM e JOIN level USING (site, weekday) GROUP BY ALL
)
SELECT site, day, contacts, converted, conversion_pct, expected_pct, spread_pct, abs(conversion_pct - expected_pct) > 4.5 * spread_pct AS unusual
FROM e JOIN level USING (site, weekday) JOIN spread USING (site);
