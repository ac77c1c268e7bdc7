WITH RECURSIVE tolls AS MATERIALIZED ${segment_tolls},
walk AS (
  SELECT time_s, qid, xway, s_init, s_end, if(s_end >= s_init, 0, 1) AS dir, s_init AS seg,
         abs(s_end - s_init) + 1 AS miles_left, time_s::BIGINT AS clock, 0::BIGINT AS route_toll
  FROM car_reports
  WHERE rec_type = 4 AND xway IS NOT NULL AND s_init BETWEEN 0 AND 99 AND s_end BETWEEN 0 AND 99
  UNION ALL
  SELECT time_s, qid, walk.xway, s_init, s_end, walk.dir, walk.seg + if(walk.dir = 0, 1, -1),
         miles_left - 1,
         clock + ceil(3600 / greatest(floor(coalesce(lav, 60)), 1))::BIGINT,
         route_toll + coalesce(toll, 0)
  FROM walk
  LEFT JOIN tolls
    ON tolls.xway = walk.xway AND tolls.dir = walk.dir AND tolls.seg = walk.seg
   AND window_end = floor(clock / 60) * 60 + 60
  WHERE miles_left > 0
)
SELECT time_s, qid, xway, s_init, s_end, clock - time_s AS travel_s, route_toll
FROM walk
WHERE miles_left = 0
