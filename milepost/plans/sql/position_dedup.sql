SELECT vid, time_s, xway, dir, seg, lane, speed, arrival_s,
       count(*) OVER copies AS n_copies,
       count(DISTINCT (xway, dir, seg, lane, speed)) OVER copies > 1 AS conflicting
FROM ${positions}
WINDOW copies AS (PARTITION BY vid, time_s)
QUALIFY row_number() OVER (copies ORDER BY arrival_s, xway, dir, seg, lane, speed) = 1
