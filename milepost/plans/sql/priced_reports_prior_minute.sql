SELECT vid, time_s, xway, dir, seg, lane, coalesce(lav, 0) AS lav, coalesce(toll, 0) AS toll
FROM (SELECT *, floor(time_s / 60) * 60 AS window_end FROM ${positions}) reports
LEFT JOIN ${segment_tolls} tolls USING (window_end, xway, dir, seg)
