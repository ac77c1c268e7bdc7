WITH windows AS (
  SELECT xway, (floor(time_s / 300) * 300 + 300)::INT AS window_end,
         count(*) AS n_reports,
         count(*) FILTER (arrival_s - time_s > 30) AS n_late,
         count(*) FILTER (arrival_s < time_s) AS n_ahead,
         list_sort(list(arrival_s - time_s)) AS delays
  FROM ${positions}
  GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(n_reports * 50 + 99) // 100] AS p50_delay_s,
       delays[(n_reports * 99 + 99) // 100] AS p99_delay_s,
       delays[n_reports] AS max_delay_s
FROM windows
