SELECT vid, time_s, xway, dir, seg, accident_seg
FROM (SELECT *, floor(time_s / 30) * 30 + 30 AS window_end FROM ${positions}) reports
JOIN ${accident_zones} zones USING (window_end, xway, dir, seg)
