WITH nearby AS (
  SELECT episode.*, vid, speed,
         CASE
           WHEN time_s < first_window_end - 120 THEN 'before'
           WHEN time_s < last_window_end THEN 'during'
           ELSE 'after'
         END AS phase
  FROM ${accident_episodes} episode
  LEFT JOIN ${positions} report
    ON report.xway = episode.xway AND report.dir = episode.dir
   AND report.seg BETWEEN episode.seg - 4 AND episode.seg
   AND time_s >= first_window_end - 420 AND time_s < last_window_end + 300
)
SELECT xway, dir, seg, first_window_end, last_window_end,
       count(DISTINCT vid) FILTER (phase = 'during') AS n_affected,
       avg(speed) FILTER (phase = 'before') AS speed_before,
       avg(speed) FILTER (phase = 'during') AS speed_during,
       avg(speed) FILTER (phase = 'after') AS speed_after
FROM nearby
GROUP BY ALL
