WITH RECURSIVE episodes AS ${accident_episodes},
parents AS (
  SELECT child.*, parent.seg AS parent_seg, parent.first_window_end AS parent_window_end
  FROM episodes child
  LEFT JOIN episodes parent
    ON parent.xway = child.xway AND parent.dir = child.dir AND abs(parent.seg - child.seg) <= 4
   AND child.first_window_end > parent.first_window_end
   AND child.first_window_end <= parent.last_window_end + 120
  QUALIFY row_number() OVER (PARTITION BY child.xway, child.dir, child.seg, child.first_window_end
                             ORDER BY parent.first_window_end DESC, parent.seg) = 1
), chain AS (
  SELECT xway, dir, seg, first_window_end,
         seg AS root_seg, first_window_end AS root_window_end, 0 AS n_steps
  FROM parents
  WHERE parent_seg IS NULL
  UNION ALL
  SELECT child.xway, child.dir, child.seg, child.first_window_end,
         root_seg, root_window_end, n_steps + 1
  FROM chain
  JOIN parents child
    ON child.xway = chain.xway AND child.dir = chain.dir
   AND parent_seg = chain.seg AND parent_window_end = chain.first_window_end
)
SELECT * FROM chain
