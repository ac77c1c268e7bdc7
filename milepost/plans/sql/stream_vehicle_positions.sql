SELECT vid, time_s, xway, dir, seg, lane, speed, lane <> 4 AS on_road
FROM ${positions}
WHERE time_s <= arrival_s
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY (time_s, xway, dir, seg, lane, speed) DESC) = 1
