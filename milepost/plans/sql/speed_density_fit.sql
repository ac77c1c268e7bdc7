SELECT xway, dir, count(*) AS n_points,
       round(regr_intercept(lav, nov), 8) AS intercept,
       round(regr_slope(lav, nov), 8) AS slope,
       round(regr_intercept(lav, nov) + 50 * regr_slope(lav, nov), 8) AS lav_at_50
FROM ${segment_statistics}
GROUP BY ALL
HAVING count(DISTINCT nov) >= 2
