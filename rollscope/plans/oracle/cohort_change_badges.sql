-- cohort_change_badges: reference statement over views named after the raw tables.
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
), seg AS (
  SELECT * FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
), ac AS (
  SELECT c.*, co.seller_id IS NOT NULL AS matched, CASE COALESCE(seg.sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(seg.sub_segment, 'LOLO') END AS t
  FROM c
  LEFT JOIN co ON co.seller_id = c.seller_id AND co.site = c.site AND co.day = c.day
  LEFT JOIN seg ON seg.seller_id = c.seller_id AND seg.site = c.site
  WHERE c.day < DATE '2026-05-01'
),
cohort AS (SELECT DISTINCT seller_id, site, t FROM ac WHERE NOT matched),
vol AS (
  SELECT seller_id, strftime(approved_ts, '%Y-%m') AS month, SUM(amount_usd) AS total
  FROM payments
  WHERE seller_id IS NOT NULL AND CAST(approved_ts AS DATE) >= DATE '2026-04-01' AND CAST(approved_ts AS DATE) < DATE '2026-06-01'
  GROUP BY 1, 2
),
imp AS (
  SELECT cohort.t AS sub_segment, COUNT(DISTINCT cohort.seller_id) AS sellers,
    AVG(CASE WHEN vol.month = '2026-04' THEN vol.total END) AS b,
    AVG(CASE WHEN vol.month = '2026-05' THEN vol.total END) AS n
  FROM cohort LEFT JOIN vol ON vol.seller_id = cohort.seller_id
  GROUP BY 1
),
x AS (SELECT sub_segment, ROUND(CAST((n - b) AS DOUBLE) / NULLIF(CAST(b AS DOUBLE), 0) * 100, 1) AS change_pct FROM imp)
SELECT sub_segment, change_pct, CASE WHEN change_pct < 0 THEN 'red' WHEN change_pct >= 0 THEN 'green' END AS badge FROM x;
