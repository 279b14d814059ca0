-- stream_shipment_status: reference statement over views named after the raw tables.
WITH r AS (
  SELECT shipping_number, lower(trim(status)) AS s, status_ts,
    ROW_NUMBER() OVER (PARTITION BY shipping_number ORDER BY status_ts DESC, lower(trim(status)) DESC) AS rn
  FROM shipments WHERE status IS NOT NULL
)
SELECT shipping_number, s AS status, status_ts, s = 'delivered' AS delivered FROM r WHERE rn = 1;
