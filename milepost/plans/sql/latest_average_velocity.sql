-- The decimal keeps floating-point noise from deciding a value that lies exactly half-way.
SELECT window_end, xway, dir, seg, round(avg(mean_speed)::DECIMAL(24, 11), 6)::DOUBLE AS lav
FROM ${vehicle_average_speed}
GROUP BY ALL
