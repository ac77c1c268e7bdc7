WITH followed AS (
  SELECT *, lead(lane) OVER (PARTITION BY vid ORDER BY time_s, xway, dir, seg) AS next_lane
  FROM ${toll_notifications}
)
SELECT xway, dir, seg, count(*) AS n_quotes, sum(toll)::BIGINT AS quoted_total,
       sum(if(next_lane <> 4, toll, 0))::BIGINT AS charged_total,
       sum(if(next_lane = 4, toll, 0))::BIGINT AS cancelled_total,
       sum(if(next_lane IS NULL, toll, 0))::BIGINT AS open_total
FROM followed
WHERE toll > 0
GROUP BY ALL
