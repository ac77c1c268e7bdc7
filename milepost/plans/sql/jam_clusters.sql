WITH RECURSIVE cells AS (
  SELECT *, row_number() OVER (ORDER BY xway, dir, window_end, seg) AS cell
  FROM ${segment_statistics}
  WHERE lav < 40
), steps AS (
  SELECT *, unnest([0, 0, -60, 60]) AS later, unnest([-1, 1, 0, 0]) AS further FROM cells
), touching AS (
  SELECT steps.cell, other.cell AS neighbour
  FROM steps
  JOIN cells other
    ON other.xway = steps.xway AND other.dir = steps.dir
   AND other.window_end = steps.window_end + later AND other.seg = steps.seg + further
), reached AS (
  -- A jam's first cell has no earlier neighbour, so it is enough to spread out from such cells.
  SELECT cell, cell AS source
  FROM cells
  WHERE cell NOT IN (SELECT cell FROM touching WHERE neighbour < cell)
  UNION
  SELECT neighbour, source FROM reached JOIN touching USING (cell) WHERE neighbour > source
)
SELECT xway, dir, min(window_end) AS first_window_end, arg_min(seg, cell) AS origin_seg,
       max(window_end) AS last_window_end, min(seg) AS min_seg, max(seg) AS max_seg,
       count(*) AS n_cells, sum(nov)::BIGINT AS vehicle_minutes
FROM cells
JOIN (SELECT cell, min(source) AS jam FROM reached GROUP BY cell) jams USING (cell)
GROUP BY xway, dir, jam
