-- reading_delay: reference statement over views named after the raw tables.
WITH o AS (
  -- orders with the seller reference read as an integer
  SELECT *,
    CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS seller_id,
    CAST(requested_ts AS DATE) AS day
  FROM service_orders
), ko AS (
  -- distinct paper-roll orders of known sellers with a shipping number
  SELECT DISTINCT order_id, seller_id, site, requested_ts, shipping_number
  FROM o
  WHERE flow_type = 'PAPER_ROLL' AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND day >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013) AND shipping_number IS NOT NULL
), pairs AS (
  -- every order with every reading of its shipping number, reduced to the first reading
  SELECT ko.order_id, ko.seller_id, ko.site, ko.requested_ts, ko.shipping_number, MIN(r.read_ts) AS read_ts
  FROM ko JOIN stock_readings r ON r.shipping_number = ko.shipping_number
  GROUP BY 1, 2, 3, 4, 5
), tiers AS (
  -- distinct merged tiers of the active snapshot rows
  SELECT DISTINCT seller_id, site,
    CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS rtier
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), x AS (
  SELECT COALESCE(tiers.rtier, 'LOLO') AS tier, pairs.read_ts < pairs.requested_ts AS before,
    trunc((epoch_us(pairs.read_ts) - epoch_us(pairs.requested_ts)) / 60000000.0) AS delay_min
  FROM pairs LEFT JOIN tiers ON tiers.seller_id = pairs.seller_id AND tiers.site = pairs.site
)
SELECT tier AS sub_segment, COUNT(*) AS orders_with_reading,
  COUNT(*) FILTER (WHERE before) AS read_before_order,
  COUNT(*) FILTER (WHERE NOT before AND delay_min < 60) AS read_within_hour,
  COUNT(*) FILTER (WHERE delay_min > 1440) AS read_after_day,
  quantile_cont(delay_min, 0.5) AS median_delay_min,
  quantile_cont(delay_min, 0.9) AS p90_delay_min
FROM x GROUP BY 1;
