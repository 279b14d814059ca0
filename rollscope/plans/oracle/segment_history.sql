-- segment_history: reference statement over views named after the raw tables.
WITH r AS (
  SELECT seller_id, site, snapshot_date, sub_segment, segment, volume_band, active_flag,
    ROW_NUMBER() OVER (PARTITION BY seller_id, site, snapshot_date
      ORDER BY sub_segment NULLS LAST, segment NULLS LAST, volume_band NULLS LAST, active_flag NULLS LAST) AS rn
  FROM seller_segments
),
s AS (SELECT * FROM r WHERE rn = 1),
m AS (
  SELECT *,
    LEAD(snapshot_date) OVER w AS next_date,
    CASE WHEN LAG(snapshot_date) OVER w IS NULL
      OR LAG(active_flag) OVER w IS DISTINCT FROM active_flag
      OR LAG(segment) OVER w IS DISTINCT FROM segment
      OR LAG(sub_segment) OVER w IS DISTINCT FROM sub_segment
      OR LAG(volume_band) OVER w IS DISTINCT FROM volume_band THEN 1 ELSE 0 END AS st
  FROM s WINDOW w AS (PARTITION BY seller_id, site ORDER BY snapshot_date)
),
g AS (SELECT *, SUM(st) OVER (PARTITION BY seller_id, site ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT seller_id, site, MIN(snapshot_date) AS valid_from, arg_max_null(next_date, snapshot_date) AS valid_to,
  ANY_VALUE(active_flag) AS active_flag, ANY_VALUE(segment) AS segment, ANY_VALUE(sub_segment) AS sub_segment,
  ANY_VALUE(volume_band) AS volume_band, COUNT(*) AS snapshots
FROM g GROUP BY seller_id, site, run;
