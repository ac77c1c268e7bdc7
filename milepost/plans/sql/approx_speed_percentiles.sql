WITH hours AS (
  SELECT (floor(time_s / 3600) * 3600 + 3600)::INT AS window_end, xway, dir, seg,
         count(*) AS n_reports, list_sort(list(speed)) AS speeds
  FROM ${positions}
  GROUP BY ALL
)
SELECT * EXCLUDE (speeds),
       speeds[(n_reports * 15 + 99) // 100] AS p15_speed,
       speeds[(n_reports * 50 + 99) // 100] AS p50_speed,
       speeds[(n_reports * 85 + 99) // 100] AS p85_speed
FROM hours
