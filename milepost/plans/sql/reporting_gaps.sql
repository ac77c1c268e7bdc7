WITH seconds AS (
  SELECT * FROM ${positions}
  QUALIFY row_number() OVER (PARTITION BY vid, xway, dir, time_s ORDER BY seg, lane) = 1
)
SELECT vid, xway, dir,
       time_s AS from_s, lead(time_s) OVER road AS to_s,
       seg AS from_seg, lead(seg) OVER road AS to_seg,
       (to_s - from_s - 1) // 30 AS n_missed
FROM seconds
WINDOW road AS (PARTITION BY vid, xway, dir ORDER BY time_s)
QUALIFY to_s - from_s > 30 AND lane <> 4 AND lead(lane) OVER road <> 0
