-- duplicate_rows_report: reference statement over views named after the raw tables.
SELECT 'contacts' AS table_name, (SELECT COUNT(*) FROM contacts) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM contacts)) AS distinct_rows, (SELECT COUNT(*) FROM contacts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM contacts)) AS repeated_rows
UNION ALL
SELECT 'service_orders' AS table_name, (SELECT COUNT(*) FROM service_orders) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM service_orders)) AS distinct_rows, (SELECT COUNT(*) FROM service_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM service_orders)) AS repeated_rows
UNION ALL
SELECT 'seller_segments' AS table_name, (SELECT COUNT(*) FROM seller_segments) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM seller_segments)) AS distinct_rows, (SELECT COUNT(*) FROM seller_segments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM seller_segments)) AS repeated_rows
UNION ALL
SELECT 'shipments' AS table_name, (SELECT COUNT(*) FROM shipments) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shipments)) AS distinct_rows, (SELECT COUNT(*) FROM shipments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shipments)) AS repeated_rows
UNION ALL
SELECT 'stock_readings' AS table_name, (SELECT COUNT(*) FROM stock_readings) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_readings)) AS distinct_rows, (SELECT COUNT(*) FROM stock_readings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_readings)) AS repeated_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT COUNT(*) FROM payments) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows, (SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS repeated_rows;
