-- shipment_lead_time: reference statement over views named after the raw tables.
WITH o AS (
  -- orders with the seller reference read as an integer
  SELECT *,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    CAST(requested_ts AS DATE) AS day
  FROM service_orders
), ko AS (
  -- distinct paper-roll orders of known sellers with their kind
  SELECT DISTINCT order_id, seller_id, site, requested_ts, shipping_number,
    CASE WHEN COALESCE(call_center = 'CX' AND request_type = 'EMERGENCY', false) THEN 'emergency' ELSE 'other' END AS kind
  FROM o
  WHERE flow_type = 'PAPER_ROLL' AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND day >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), d AS (
  -- first delivered status per shipping number (upper-cased, untrimmed)
  SELECT shipping_number, MIN(status_ts) AS delivered_ts FROM shipments WHERE upper(status) = 'DELIVERED' GROUP BY 1
), tiers AS (
  -- distinct merged tiers of the active snapshot rows
  SELECT DISTINCT seller_id, site,
    CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS rtier
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), x AS (
  SELECT COALESCE(tiers.rtier, 'LOLO') AS tier, ko.kind, ko.shipping_number, d.delivered_ts,
    trunc((epoch_us(d.delivered_ts) - epoch_us(ko.requested_ts)) / 3600000000.0) AS hours
  FROM ko
  LEFT JOIN d ON d.shipping_number = ko.shipping_number
  LEFT JOIN tiers ON tiers.seller_id = ko.seller_id AND tiers.site = ko.site
)
SELECT tier AS sub_segment, kind, COUNT(*) AS orders, COUNT(shipping_number) AS shipped, COUNT(delivered_ts) AS delivered,
  quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM x GROUP BY 1, 2;
