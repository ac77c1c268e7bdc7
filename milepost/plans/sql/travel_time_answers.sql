WITH requests AS (
  SELECT row_number() OVER () AS request_no, time_s, qid, xway, s_init, s_end,
         xway IS NOT NULL AND s_init BETWEEN 0 AND 99 AND s_end BETWEEN 0 AND 99 AS is_route
  FROM car_reports
  WHERE rec_type = 4
), miles AS (
  SELECT request_no, xway, if(s_end >= s_init, 0, 1) AS dir, floor(time_s / 60) * 60 AS window_end,
         unnest(generate_series(least(s_init, s_end), greatest(s_init, s_end))) AS seg
  FROM requests
  WHERE is_route
), routes AS (
  SELECT request_no, sum(3600 / greatest(coalesce(lav, 60), 1)) AS travel_s,
         sum(coalesce(toll, 0))::BIGINT AS route_toll
  FROM miles
  LEFT JOIN ${segment_tolls} tolls USING (window_end, xway, dir, seg)
  GROUP BY request_no
)
SELECT time_s, qid, xway, s_init, s_end, travel_s, route_toll
FROM requests LEFT JOIN routes USING (request_no)
