SELECT *, 2 * (nov - 50) * (nov - 50) AS tentative_toll
FROM ${segment_statistics}
WHERE nov > 50 AND lav < 40
