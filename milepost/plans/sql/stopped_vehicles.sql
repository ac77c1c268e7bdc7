WITH standing AS (
  SELECT *, ((floor(time_s / 30) + unnest([1, 2, 3, 4])) * 30)::INT AS window_end
  FROM ${positions}
  WHERE speed = 0
)
SELECT window_end, vid, xway, dir, seg, count(*) OVER (PARTITION BY window_end, vid) AS n_reports
FROM standing
QUALIFY n_reports >= 4
    AND row_number() OVER (PARTITION BY window_end, vid ORDER BY time_s, xway, dir, seg) = 1
