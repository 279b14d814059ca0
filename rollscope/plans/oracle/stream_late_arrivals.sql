-- stream_late_arrivals: reference statement over views named after the raw tables.
SELECT CAST(created_ts AS DATE) AS day, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE loaded_ts > created_ts + INTERVAL 24 HOUR) AS late_rows,
  CAST(COUNT(*) FILTER (WHERE loaded_ts > created_ts + INTERVAL 24 HOUR) AS DOUBLE) / COUNT(*) AS late_share
FROM contacts WHERE created_ts IS NOT NULL GROUP BY 1;
