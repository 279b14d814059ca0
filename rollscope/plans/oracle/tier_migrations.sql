-- tier_migrations: reference statement over views named after the raw tables.
WITH a AS (
  SELECT seller_id, site, snapshot_date,
    CASE WHEN active_flag = 1 THEN COALESCE(sub_segment, 'LOLO') END AS t
  FROM seller_segments WHERE snapshot_date IN (DATE '2026-04-01', DATE '2026-05-01')
),
k AS (SELECT DISTINCT seller_id, site, snapshot_date FROM a),
act AS (SELECT DISTINCT seller_id, site, snapshot_date, t FROM a WHERE t IS NOT NULL),
tt AS (
  SELECT k.seller_id, k.site, k.snapshot_date, COALESCE(act.t, 'LOLO') AS t
  FROM k LEFT JOIN act ON act.seller_id = k.seller_id AND act.site = k.site AND act.snapshot_date = k.snapshot_date
)
SELECT f.t AS from_tier, n.t AS to_tier, COUNT(DISTINCT (f.seller_id, f.site)) AS sellers
FROM tt f JOIN tt n ON n.seller_id = f.seller_id AND n.site = f.site
WHERE f.snapshot_date = DATE '2026-04-01' AND n.snapshot_date = DATE '2026-05-01'
GROUP BY 1, 2;
