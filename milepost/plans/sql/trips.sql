WITH marked AS (
  SELECT *, time_s - lag(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) > 120 AS resumes
  FROM ${positions}
), numbered AS (
  SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS trip_no
  FROM marked
)
SELECT vid, xway, dir, min(time_s) AS start_s, max(time_s) AS end_s,
       first(seg ORDER BY time_s, seg) AS entry_seg, last(seg ORDER BY time_s, seg) AS exit_seg,
       count(*) AS n_reports, avg(speed) AS mean_speed, bool_or(lane = 4) AS exited
FROM numbered
GROUP BY vid, xway, dir, trip_no
