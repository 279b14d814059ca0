-- ingest_payments: reference statement over views named after the raw tables.
SELECT DISTINCT payment_id, seller_id, site, approved_ts, strftime(approved_ts, '%Y-%m') AS approved_month, amount_usd
FROM payments WHERE payment_id IS NOT NULL;
