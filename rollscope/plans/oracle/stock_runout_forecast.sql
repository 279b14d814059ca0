WITH readings AS (
  SELECT seller_id, site, read_ts, min(trim(stock_pct)::DOUBLE) AS stock
  FROM stock_levels
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND seller_id NOT IN (2990000007, 2990000013)
    AND regexp_full_match(trim(stock_pct), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  GROUP BY ALL
),
steps AS (
  SELECT *, lag(stock) OVER w - stock AS fallen, date_diff('microsecond', lag(read_ts) OVER w, read_ts) / 8.64e10 AS days
  FROM readings WINDOW w AS (PARTITION BY seller_id, site ORDER BY read_ts)
),
sellers AS (
  SELECT seller_id, site, max(read_ts) AS read_ts, arg_max(stock, read_ts) AS stock_pct,
    sum(fallen) FILTER (fallen >= 0) / sum(days) FILTER (fallen >= 0) AS daily_use
  FROM steps GROUP BY ALL
)
SELECT *, stock_pct / nullif(daily_use, 0) AS days_left,
  EXISTS (
    SELECT 1 FROM service_orders o
    WHERE o.flow_type = 'PAPER_ROLL' AND o.site = s.site AND o.requested_ts > s.read_ts
      AND regexp_full_match(trim(o.seller_ref), '[+-]?[0-9]+') AND try_cast(trim(o.seller_ref) AS BIGINT) = s.seller_id
  ) AS ordered_since
FROM sellers s
