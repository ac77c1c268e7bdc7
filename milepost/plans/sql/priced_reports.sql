SELECT vid, time_s, xway, dir, seg, lane, lav, toll
FROM (SELECT *, floor(time_s / 30) * 30 + 30 AS window_end FROM ${positions}) reports
JOIN ${segment_tolls} tolls USING (window_end, xway, dir, seg)
