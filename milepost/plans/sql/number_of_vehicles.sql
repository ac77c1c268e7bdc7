SELECT (floor(time_s / 60) * 60 + 60)::INT AS window_end, xway, dir, seg, count(DISTINCT vid) AS nov
FROM ${positions}
GROUP BY ALL
