WITH reports AS (
  SELECT *, row_number() OVER () AS report_no, floor(time_s / 60) * 60 AS minute_start
  FROM ${positions}
)
SELECT vid, time_s, xway, dir, seg, min(accident_seg) AS accident_seg
FROM reports
JOIN ${accident_zones} zones USING (xway, dir, seg)
WHERE window_end IN (minute_start - 30, minute_start)
GROUP BY report_no, vid, time_s, xway, dir, seg
