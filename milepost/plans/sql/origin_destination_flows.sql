WITH routes AS (
  SELECT xway, dir, entry_seg, exit_seg, count(*) AS n_trips, count(DISTINCT vid) AS n_vehicles,
         avg(end_s - start_s) AS mean_duration_s, list_sort(list(end_s - start_s)) AS durations
  FROM ${trips}
  WHERE exited
  GROUP BY ALL
)
SELECT * EXCLUDE (durations),
       durations[(n_trips * 50 + 99) // 100] AS p50_duration_s,
       durations[(n_trips * 95 + 99) // 100] AS p95_duration_s
FROM routes
