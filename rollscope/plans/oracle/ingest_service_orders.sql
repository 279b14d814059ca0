-- ingest_service_orders: reference statement over views named after the raw tables.
WITH o AS (
  SELECT *, CASE WHEN regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') THEN try_cast(trim(seller_ref) AS BIGINT) END AS sid
  FROM service_orders
)
SELECT DISTINCT order_id, sid AS seller_id, site, requested_ts, CAST(requested_ts AS DATE) AS request_day, flow_type,
  call_center, channel, request_type, shipping_number
FROM o WHERE seller_ref IS NULL OR sid IS NOT NULL;
