-- volume_band_counts: reference statement over views named after the raw tables.
SELECT COALESCE(sub_segment, 'LOLO') AS sub_segment, volume_band, COUNT(*) AS sellers
FROM seller_segments
WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND snapshot_date = DATE '2026-04-01' AND active_flag = 1
  AND volume_band IS NOT NULL AND volume_band <> '0'
GROUP BY 1, 2;
