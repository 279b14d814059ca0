-- ingest_seller_segments: reference statement over views named after the raw tables.
WITH d AS (SELECT DISTINCT * FROM seller_segments)
SELECT d.*, COUNT(*) OVER (PARTITION BY seller_id, site, snapshot_date) > 1 AS conflict FROM d;
