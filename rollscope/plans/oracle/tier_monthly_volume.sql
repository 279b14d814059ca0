-- tier_monthly_volume: reference statement over views named after the raw tables.
WITH t AS (
  SELECT DISTINCT seller_id, CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS sub_segment
  FROM seller_segments WHERE snapshot_date = DATE '2026-04-01' AND active_flag = 1
),
p AS (SELECT * FROM payments WHERE seller_id IS NOT NULL AND approved_ts IS NOT NULL)
SELECT strftime(p.approved_ts, '%Y-%m') AS month, COALESCE(t.sub_segment, 'LOLO') AS sub_segment,
  COUNT(DISTINCT p.seller_id) AS sellers, CAST(SUM(p.amount_usd) AS DOUBLE) AS volume_usd,
  CAST(SUM(p.amount_usd) AS DOUBLE) / COUNT(DISTINCT p.seller_id) AS mean_seller_usd
FROM p LEFT JOIN t ON t.seller_id = p.seller_id
GROUP BY 1, 2;
