-- orphan_shipments: reference statement over views named after the raw tables.
SELECT shipping_number, COUNT(*) AS rows, MIN(status_ts) AS first_status_ts
FROM shipments
WHERE shipping_number NOT IN (SELECT shipping_number FROM service_orders WHERE shipping_number IS NOT NULL)
GROUP BY 1;
