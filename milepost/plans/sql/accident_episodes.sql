WITH numbered AS (
  SELECT *,
         window_end - 30 * row_number() OVER (PARTITION BY xway, dir, seg ORDER BY window_end)
           AS run
  FROM ${accidents}
)
SELECT xway, dir, seg, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       max(n_stopped) AS peak_stopped, count(DISTINCT vid) AS n_vehicles
FROM numbered
JOIN ${stopped_vehicles} stopped USING (window_end, xway, dir, seg)
GROUP BY xway, dir, seg, run
