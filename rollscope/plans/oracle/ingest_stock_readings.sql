-- ingest_stock_readings: reference statement over views named after the raw tables.
SELECT shipping_number,
  CASE WHEN regexp_full_match(trim(stock_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(stock_pct) AS DOUBLE) END AS stock_pct,
  read_ts
FROM stock_readings
WHERE stock_pct IS NULL OR regexp_full_match(trim(stock_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)');
