WITH jumps AS (
  SELECT vid, time_s
  FROM ${positions}
  WHERE seg BETWEEN 0 AND 99
  WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, xway, dir, seg)
  QUALIFY time_s - lag(time_s) OVER vehicle <= 30
      AND (xway <> lag(xway) OVER vehicle OR abs(seg - lag(seg) OVER vehicle) > 2)
)
SELECT vid, count(*) AS n_jumps, min(time_s) AS first_jump_s, max(time_s) AS last_jump_s
FROM jumps
GROUP BY vid
