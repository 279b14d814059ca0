-- snapshot_conflicts: reference statement over views named after the raw tables.
WITH d AS (SELECT DISTINCT * FROM seller_segments),
k AS (SELECT snapshot_date, seller_id, site, COUNT(*) AS variants FROM d GROUP BY 1, 2, 3),
r AS (SELECT snapshot_date, COUNT(*) AS n FROM seller_segments GROUP BY 1),
dd AS (SELECT snapshot_date, COUNT(*) AS n FROM d GROUP BY 1)
SELECT k.snapshot_date, COUNT(*) AS keys, COUNT(*) FILTER (WHERE variants >= 2) AS conflicting_keys,
  CAST(ANY_VALUE(r.n) - ANY_VALUE(dd.n) AS BIGINT) AS repeated_rows
FROM k JOIN r ON r.snapshot_date IS NOT DISTINCT FROM k.snapshot_date JOIN dd ON dd.snapshot_date IS NOT DISTINCT FROM k.snapshot_date
GROUP BY 1;
