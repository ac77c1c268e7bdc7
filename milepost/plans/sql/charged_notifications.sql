SELECT *, if(lane = 4, 0, lag(toll, 1, 0) OVER vehicle) AS charge
FROM ${toll_notifications}
WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, xway, dir, seg)
