-- top_sellers_by_volume: reference statement over views named after the raw tables.
WITH v AS (
  SELECT site, seller_id, SUM(amount_usd) AS volume_usd FROM payments
  WHERE seller_id IS NOT NULL AND CAST(approved_ts AS DATE) >= DATE '2026-05-01' AND CAST(approved_ts AS DATE) < DATE '2026-06-01'
  GROUP BY 1, 2
)
SELECT site, CAST(rk AS INTEGER) AS rank, seller_id, CAST(volume_usd AS DECIMAL(28, 2)) AS volume_usd FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site ORDER BY volume_usd DESC, seller_id) AS rk FROM v
) WHERE rk <= 10;
