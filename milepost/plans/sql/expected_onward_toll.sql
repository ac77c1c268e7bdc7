WITH RECURSIVE quoted AS (
  SELECT xway, dir, seg, count(*) AS n_quotes FROM ${toll_notifications} GROUP BY ALL
), moves AS MATERIALIZED (
  SELECT quoted.xway, quoted.dir, quoted.seg AS origin, paid.seg, charge, n_quotes
  FROM ${toll_assessments} paid
  JOIN quoted ON quoted.xway = quote_xway AND quoted.dir = quote_dir AND quoted.seg = quote_seg
  WHERE paid.xway = quote_xway AND paid.dir = quote_dir
    AND if(paid.dir = 1, paid.seg < quote_seg, paid.seg > quote_seg)
), expected AS (
  -- Pass n holds what a vehicle is expected to pay at its n-th move from each segment.
  SELECT xway, dir, origin AS seg, sum(charge / n_quotes) AS amount FROM moves GROUP BY 1, 2, 3
  UNION ALL
  SELECT xway, dir, origin, sum(amount / n_quotes)
  FROM moves JOIN expected USING (xway, dir, seg)
  GROUP BY 1, 2, 3
)
SELECT xway, dir, seg, n_quotes, coalesce(sum(amount), 0) AS onward_toll
FROM quoted LEFT JOIN expected USING (xway, dir, seg)
GROUP BY ALL
