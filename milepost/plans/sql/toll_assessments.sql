SELECT vid, time_s, xway, dir, seg,
       lag(time_s) OVER vehicle AS quote_time_s,
       lag(xway) OVER vehicle AS quote_xway,
       lag(dir) OVER vehicle AS quote_dir,
       lag(seg) OVER vehicle AS quote_seg,
       lag(toll) OVER vehicle AS charge
FROM ${toll_notifications}
WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, xway, dir, seg)
QUALIFY charge IS NOT NULL AND lane <> 4
