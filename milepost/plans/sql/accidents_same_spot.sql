WITH standing AS (
  SELECT *, ((floor(time_s / 30) + unnest([1, 2, 3, 4])) * 30)::INT AS window_end
  FROM ${positions}
  WHERE speed = 0 AND pos >= 0
), stopped AS (
  SELECT window_end, xway, dir, lane, pos, vid
  FROM standing
  GROUP BY ALL
  HAVING count(DISTINCT time_s) >= 4
)
SELECT window_end, xway, dir, lane, pos, count(*) AS n_stopped
FROM stopped
GROUP BY ALL
HAVING count(*) >= 2
