SELECT CASE grouping(quarters.xway, quarter_end)
         WHEN 0 THEN 'quarter' WHEN 1 THEN 'expressway' ELSE 'network'
       END AS grain,
       coalesce(quarters.xway, -1) AS xway, coalesce(quarter_end, -1) AS window_end,
       count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles
FROM (SELECT *, (floor(time_s / 900) * 900 + 900)::INT AS quarter_end FROM ${positions}) quarters
GROUP BY ROLLUP (quarters.xway, quarter_end)
HAVING count(*) > 0
