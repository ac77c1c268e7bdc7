WITH covered AS (
  SELECT window_end, xway, dir, seg AS accident_seg, unnest([0, 1, 2, 3, 4]) AS distance
  FROM ${accidents}
)
SELECT window_end, xway, dir, accident_seg + if(dir = 1, distance, -distance) AS seg,
       arg_min(accident_seg, distance) AS accident_seg
FROM covered
GROUP BY 1, 2, 3, 4
