WITH run AS (
  SELECT vid, 0 AS day_no, quote_xway AS xway, sum(charge)::BIGINT AS paid
  FROM ${toll_assessments}
  GROUP BY vid, quote_xway
  HAVING paid > 0
)
SELECT vid, day_no, xway, coalesce(paid, totals.total_toll) AS total_toll,
       CASE
         WHEN paid IS NULL THEN 'kept'
         WHEN totals.total_toll IS NULL THEN 'inserted'
         ELSE 'replaced'
       END AS origin
FROM ${daily_toll_totals} totals FULL JOIN run USING (vid, day_no, xway)
