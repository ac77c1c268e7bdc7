WITH numbered AS (
  SELECT *,
         window_end - 60 * row_number() OVER (PARTITION BY xway, dir, seg ORDER BY window_end)
           AS run
  FROM ${congested_segments}
)
SELECT xway, dir, seg, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS n_minutes, max(nov) AS peak_nov, min(lav) AS min_lav,
       sum(nov)::BIGINT AS vehicle_minutes
FROM numbered
GROUP BY xway, dir, seg, run
