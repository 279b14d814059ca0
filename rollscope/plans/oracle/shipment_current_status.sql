-- shipment_current_status: reference statement over views named after the raw tables.
WITH r AS (
  SELECT shipping_number, lower(trim(status)) AS s, status_ts,
    ROW_NUMBER() OVER (PARTITION BY shipping_number ORDER BY status_ts DESC, lower(trim(status)) DESC) AS rn
  FROM shipments WHERE status IS NOT NULL
),
n AS (SELECT shipping_number, COUNT(*) AS status_rows FROM shipments GROUP BY 1)
SELECT r.shipping_number, r.s AS status, r.status_ts, r.s = 'delivered' AS delivered, n.status_rows
FROM r JOIN n ON n.shipping_number = r.shipping_number WHERE rn = 1;
