-- invalid_seller_refs: reference statement over views named after the raw tables.
SELECT seller_ref, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS rows
FROM service_orders
WHERE seller_ref IS NOT NULL
  AND NOT (regexp_full_match(trim(seller_ref), '[+-]?[0-9]+') AND try_cast(trim(seller_ref) AS BIGINT) IS NOT NULL)
GROUP BY 1;
