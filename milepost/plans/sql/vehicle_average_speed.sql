SELECT ((floor(time_s / 60) + ahead) * 60)::INT AS window_end, xway, dir, seg, vid,
       count(*) AS n_reports, avg(speed) AS mean_speed
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM ${positions})
GROUP BY ALL
