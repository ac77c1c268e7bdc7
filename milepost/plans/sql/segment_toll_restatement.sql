SELECT restated.*, live.nov AS live_nov, live.toll AS live_toll
FROM ${segment_tolls} restated
LEFT JOIN ${stream_segment_tolls} live USING (window_end, xway, dir, seg)
