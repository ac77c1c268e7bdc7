WITH car_reports AS ${report_file_load}
SELECT window_end, xway, dir, seg, nov, lav
FROM ${latest_average_velocity} velocities
LEFT JOIN ${number_of_vehicles} counts USING (window_end, xway, dir, seg)
