-- stream_monthly_volume: reference statement over views named after the raw tables.
WITH p AS (
  SELECT DISTINCT ON (payment_id) * FROM payments
  WHERE seller_id IS NOT NULL AND approved_ts IS NOT NULL AND payment_id IS NOT NULL
)
SELECT seller_id, strftime(approved_ts, '%Y-%m') AS month, CAST(SUM(amount_usd) AS DECIMAL(28, 2)) AS volume_usd,
  COUNT(*) AS payments
FROM p GROUP BY 1, 2;
