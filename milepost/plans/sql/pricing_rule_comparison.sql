WITH priced AS (
  SELECT 'closing' AS pricing, * FROM ${priced_reports}
  UNION ALL
  SELECT 'prior', * FROM ${priced_reports_prior_minute}
), quotes AS (
  SELECT * FROM priced
  WINDOW vehicle AS (PARTITION BY pricing, vid ORDER BY time_s, xway, dir, seg, lane)
  QUALIFY seg IS DISTINCT FROM lag(seg) OVER vehicle
), charged AS (
  SELECT pricing, vid, if(lane = 4, 0, lag(toll, 1, 0) OVER vehicle) AS charge
  FROM quotes
  WINDOW vehicle AS (PARTITION BY pricing, vid ORDER BY time_s, xway, dir, seg)
)
SELECT vid,
       count(*) FILTER (pricing = 'closing') AS closing_quotes,
       sum(if(pricing = 'closing', charge, 0))::BIGINT AS closing_total,
       count(*) FILTER (pricing = 'prior') AS prior_quotes,
       sum(if(pricing = 'prior', charge, 0))::BIGINT AS prior_total,
       prior_total - closing_total AS difference
FROM charged
GROUP BY vid
