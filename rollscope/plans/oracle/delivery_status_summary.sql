-- delivery_status_summary: reference statement over views named after the raw tables.
WITH r AS (
  SELECT shipping_number, lower(trim(status)) AS s,
    ROW_NUMBER() OVER (PARTITION BY shipping_number ORDER BY status_ts DESC, lower(trim(status)) DESC) AS rn
  FROM shipments WHERE status IS NOT NULL
),
nums AS (SELECT DISTINCT shipping_number FROM service_orders WHERE flow_type = 'PAPER_ROLL' AND shipping_number IS NOT NULL)
SELECT COALESCE(r.s, 'missing') AS status, COUNT(DISTINCT nums.shipping_number) AS shipments
FROM nums LEFT JOIN r ON r.shipping_number = nums.shipping_number AND r.rn = 1
GROUP BY 1;
