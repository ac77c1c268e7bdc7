SELECT xway, day_no, revenue,
       CASE WHEN day_no <= 63 THEN sum(revenue) OVER (days ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
       END::BIGINT AS revenue_7d,
       revenue - lead(revenue, 7) OVER days AS week_change
FROM ${history_days}
WINDOW days AS (PARTITION BY xway ORDER BY day_no)
