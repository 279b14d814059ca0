-- time_to_order_curve: waiting chats hour by hour, and the share left without an order.
WITH c AS (
  SELECT contact_id, seller_id, site, created_ts, loaded_ts, CAST(created_ts AS DATE) AS day
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND CAST(created_ts AS DATE) >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), o AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    CAST(requested_ts AS DATE) AS day
  FROM service_orders WHERE flow_type = 'PAPER_ROLL'
), tier AS (
  SELECT DISTINCT seller_id, site,
    CASE WHEN t IN ('SMB1', 'SMB2', 'SMB3') THEN 'SMB' WHEN t IN ('LM1', 'LM2') THEN 'LM' WHEN t = 'SEM SEGMENTO' THEN 'LOLO' ELSE t END AS sub_segment
  FROM (SELECT seller_id, site, COALESCE(sub_segment, 'LOLO') AS t FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1)
), first_copy AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts) = 1
), wait AS (
  SELECT f.contact_id, f.seller_id, f.site, f.created_ts,
    (SELECT min(requested_ts) FROM o WHERE o.seller_id = f.seller_id AND o.site = f.site AND o.requested_ts >= f.created_ts
       AND call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND channel = 'CHAT') AS next_ts
  FROM first_copy f
), w AS (
  SELECT COALESCE(t.sub_segment, 'LOLO') AS sub_segment,
    epoch_us(next_ts) - epoch_us(created_ts) AS waited, (SELECT max(epoch_us(requested_ts)) FROM service_orders) - epoch_us(created_ts) AS known
  FROM wait LEFT JOIN tier t USING (seller_id, site)
), h AS (
  SELECT sub_segment, hour, count(*) FILTER (known >= hour * 3600000000 AND (waited IS NULL OR waited >= hour * 3600000000)) AS waiting,
    count(*) FILTER (known >= hour * 3600000000 AND waited >= hour * 3600000000 AND waited < (hour + 1) * 3600000000) AS ordered
  FROM w, (SELECT CAST(range AS INTEGER) AS hour FROM range(168)) GROUP BY ALL
)
SELECT sub_segment, hour, waiting, ordered,
  product(CASE WHEN waiting = 0 THEN 1 ELSE 1 - ordered / waiting END) OVER (PARTITION BY sub_segment ORDER BY hour) AS without_order
FROM h;
