-- modal_volume_band: reference statement over views named after the raw tables.
WITH bands AS (
  SELECT CASE COALESCE(sub_segment, 'LOLO') WHEN 'SMB1' THEN 'SMB' WHEN 'SMB2' THEN 'SMB' WHEN 'SMB3' THEN 'SMB' WHEN 'LM1' THEN 'LM' WHEN 'LM2' THEN 'LM' WHEN 'SEM SEGMENTO' THEN 'LOLO' ELSE COALESCE(sub_segment, 'LOLO') END AS sub_segment, volume_band, COUNT(*) AS sellers
  FROM seller_segments
  WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND snapshot_date = DATE '2026-04-01' AND active_flag = 1
    AND volume_band IS NOT NULL AND volume_band <> '0'
  GROUP BY 1, 2
)
SELECT sub_segment, volume_band, sellers FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sub_segment ORDER BY sellers DESC, volume_band) AS rn FROM bands
) WHERE rn = 1;
