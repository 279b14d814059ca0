-- channel_eligibility: reference statement over views named after the raw tables.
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
), eo AS (
  SELECT * FROM o
  WHERE flow_type = 'PAPER_ROLL' AND call_center = 'CX' AND request_type = 'EMERGENCY'
    AND site IN ('MLB', 'MLA', 'MLM', 'MLC') AND day >= DATE '2026-04-01'
    AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)
), seg AS (
  SELECT * FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), ct AS (
  SELECT c.*, co.seller_id IS NOT NULL AS matched, COALESCE(seg.sub_segment, 'LOLO') AS tier, CASE COALESCE(seg.sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(seg.sub_segment, 'LOLO') END AS rtier
  FROM c
  LEFT JOIN co ON co.seller_id = c.seller_id AND co.site = c.site AND co.day = c.day
  LEFT JOIN seg ON seg.seller_id = c.seller_id AND seg.site = c.site
), pairs AS (
  SELECT COALESCE(seg.sub_segment, 'LOLO') AS tier, CASE COALESCE(seg.sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(seg.sub_segment, 'LOLO') END AS rtier, r.stock
  FROM c
  JOIN co ON co.seller_id = c.seller_id AND co.site = c.site AND co.day = c.day
  LEFT JOIN seg ON seg.seller_id = c.seller_id AND seg.site = c.site
  LEFT JOIN (SELECT shipping_number, CASE WHEN regexp_full_match(trim(stock_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(stock_pct) AS DOUBLE) END AS stock FROM stock_readings) r ON r.shipping_number = co.shipping_number
), ec AS (
  SELECT COALESCE(seg.sub_segment, 'LOLO') AS tier, CASE COALESCE(seg.sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(seg.sub_segment, 'LOLO') END AS rtier, eo.order_id, eo.requested_ts
  FROM eo LEFT JOIN seg ON seg.seller_id = eo.seller_id AND seg.site = eo.site
), fun AS (
  SELECT rtier, COUNT(DISTINCT contact_id) AS contacts, COUNT(DISTINCT CASE WHEN matched THEN contact_id END) AS converted
  FROM ct GROUP BY rtier
),
cost AS (SELECT rtier, COUNT(order_id) AS n FROM ec GROUP BY rtier),
stk AS (SELECT rtier, ROUND(AVG(stock), 1) AS avg_stock_pct FROM pairs GROUP BY rtier),
bands AS (
  SELECT CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS rtier, volume_band, COUNT(*) AS n
  FROM seller_segments
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND snapshot_date = DATE '2026-04-01' AND active_flag = 1
    AND volume_band IS NOT NULL AND volume_band <> '0'
  GROUP BY 1, 2
),
mode AS (
  SELECT rtier, volume_band FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY rtier ORDER BY n DESC, volume_band) AS rn FROM bands
  ) WHERE rn = 1
),
sc AS (
  SELECT COALESCE(fun.rtier, cost.rtier) AS sub_segment, mode.volume_band,
    CAST(COALESCE(fun.contacts, 0) AS BIGINT) AS contacts, CAST(COALESCE(fun.converted, 0) AS BIGINT) AS converted,
    CAST(fun.converted AS DOUBLE) / NULLIF(fun.contacts, 0) * 100 AS rate,
    stk.avg_stock_pct,
    CAST(COALESCE(cost.n, 0) AS BIGINT) AS emergency_orders,
    CAST(COALESCE(cost.n, 0) * 4.5 AS DOUBLE) AS emergency_cost_usd
  FROM fun FULL JOIN cost ON cost.rtier = fun.rtier
  LEFT JOIN stk ON stk.rtier = COALESCE(fun.rtier, cost.rtier)
  LEFT JOIN mode ON mode.rtier = COALESCE(fun.rtier, cost.rtier)
)
SELECT sub_segment, sub_segment NOT IN ('HILO', 'LOLO', 'MILO') AS eligible, emergency_cost_usd FROM sc;
