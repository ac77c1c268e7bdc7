WITH weekly AS (
  SELECT xway, (day_no - 1) // 7 + 1 AS week_no, vid, sum(toll)::BIGINT AS total_toll
  FROM toll_history
  WHERE vid IS NOT NULL AND xway IS NOT NULL AND day_no >= 1
  GROUP BY ALL
  HAVING sum(toll) > 0
)
SELECT xway, week_no,
       (row_number() OVER (PARTITION BY xway, week_no ORDER BY total_toll DESC, vid))::INT AS place,
       vid, total_toll
FROM weekly
QUALIFY place <= 10
