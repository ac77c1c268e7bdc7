WITH past AS (
  SELECT *, sum(total_toll) OVER (PARTITION BY vid, xway) AS on_xway
  FROM ${daily_toll_totals}
  WHERE day_no >= 1
), history AS (
  SELECT vid, count(DISTINCT day_no) AS days, sum(total_toll) AS paid,
         sum(total_toll) FILTER (day_no <= 7) AS paid_last_week,
         first(xway ORDER BY on_xway DESC, xway) AS main_xway
  FROM past
  GROUP BY vid
)
SELECT vid, coalesce(days, 0) AS n_days,
       coalesce(paid, 0)::BIGINT AS history_total,
       coalesce(paid_last_week, 0)::BIGINT AS last_week_total,
       coalesce(total_charged, 0) AS run_total,
       history_total + run_total AS grand_total,
       main_xway
FROM history FULL JOIN ${account_totals} run USING (vid)
