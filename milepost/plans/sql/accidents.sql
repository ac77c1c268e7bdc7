SELECT window_end, xway, dir, seg, count(*) AS n_stopped
FROM ${stopped_vehicles}
GROUP BY ALL
HAVING count(*) >= 2
