SELECT window_end, xway, dir, covered AS seg, min(seg) AS accident_seg
FROM (SELECT *, seg - unnest([0, 1, 2, 3, 4]) AS covered FROM ${accidents})
GROUP BY window_end, xway, dir, covered
