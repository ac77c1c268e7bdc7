WITH counts AS ${number_of_vehicles},
grid AS (
  SELECT xway, dir, seg,
         unnest(generate_series(min(window_end), max(window_end), 60))::INT AS window_end
  FROM counts
  GROUP BY xway, dir, seg
)
SELECT grid.*, coalesce(nov, 0) AS nov, lav, grid.window_end - velocities.window_end AS lav_age_s
FROM grid
LEFT JOIN counts USING (xway, dir, seg, window_end)
ASOF JOIN ${latest_average_velocity} velocities USING (xway, dir, seg, window_end)
