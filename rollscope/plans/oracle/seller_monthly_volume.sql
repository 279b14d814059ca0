-- seller_monthly_volume: reference statement over views named after the raw tables.
WITH mv AS (
  SELECT seller_id, strftime(approved_ts, '%Y-%m') AS month, SUM(amount_usd) AS volume_usd, COUNT(*) AS payments
  FROM payments
  WHERE seller_id IS NOT NULL AND approved_ts IS NOT NULL
    AND CAST(approved_ts AS DATE) >= DATE '2026-03-01' AND CAST(approved_ts AS DATE) < DATE '2026-07-01'
  GROUP BY 1, 2
)
SELECT seller_id, month, CAST(volume_usd AS DECIMAL(28, 2)) AS volume_usd, payments FROM mv;
