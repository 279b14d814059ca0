WITH delivered AS (
  SELECT DISTINCT shipping_number FROM shipments WHERE upper(status) = 'DELIVERED'
),
events AS (
  SELECT DISTINCT seller_id, site, created_ts AS ts, contact_id, NULL::BIGINT AS order_id, false AS emergency, false AS delivered
  FROM contacts
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping'
    AND created_ts >= DATE '2026-04-01' AND seller_id NOT IN (2990000007, 2990000013)
  UNION ALL
  SELECT DISTINCT * FROM (
    SELECT CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
      site, requested_ts, NULL::BIGINT, order_id,
      coalesce(call_center = 'CX' AND request_type = 'EMERGENCY', false),
      coalesce(shipping_number IN (SELECT shipping_number FROM delivered), false)
    FROM service_orders
    WHERE flow_type = 'PAPER_ROLL' AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND requested_ts >= DATE '2026-04-01'
  ) WHERE seller_id NOT IN (2990000007, 2990000013)
),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 168 HOURS, false)::INT AS starts
  FROM events WINDOW w AS (PARTITION BY seller_id, site ORDER BY ts)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY seller_id, site ORDER BY ts) AS run FROM marked
),
timed AS (
  SELECT *, min(ts) FILTER (order_id IS NOT NULL) OVER (PARTITION BY seller_id, site, run) AS ordered FROM runs
)
SELECT seller_id, site, min(ts) AS started_ts, max(ts) AS ended_ts, count(DISTINCT contact_id) AS contacts,
  count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (emergency) AS emergency_orders,
  count(DISTINCT contact_id) FILTER (ordered IS NULL OR ts < ordered) AS contacts_before_order,
  date_diff('microsecond', min(ts), min(ordered)) / 3.6e9 AS hours_to_order, bool_or(delivered) AS delivered
FROM timed GROUP BY seller_id, site, run
