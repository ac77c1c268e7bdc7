SELECT window_end, xway, dir, seg, nov, lav
FROM ${number_of_vehicles} counts
JOIN ${latest_average_velocity} velocities USING (window_end, xway, dir, seg)
