WITH trips AS MATERIALIZED ${trips},
paid AS MATERIALIZED (
  SELECT vid, quote_xway AS xway, quote_dir AS dir, quote_time_s, charge FROM ${toll_assessments}
), billed AS (
  SELECT vid, xway, dir, start_s, count(*) AS n_tolls, sum(charge)::BIGINT AS amount
  FROM trips JOIN paid USING (vid, xway, dir)
  WHERE charge > 0 AND quote_time_s BETWEEN start_s AND end_s
  GROUP BY ALL
)
SELECT vid, xway, dir, start_s, end_s,
       coalesce(n_tolls, 0) AS n_tolls, coalesce(amount, 0) AS amount
FROM trips LEFT JOIN billed USING (vid, xway, dir, start_s)
