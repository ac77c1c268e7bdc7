WITH priced AS ${priced_reports},
quotes AS (
  SELECT priced.*, quoted_toll AS saved_toll
  FROM priced LEFT JOIN vehicle_accounts USING (vid)
  WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, xway, dir, seg, lane)
  QUALIFY seg IS DISTINCT FROM coalesce(lag(seg) OVER vehicle, last_seg)
), charged AS (
  SELECT vid, seg, toll, row_number() OVER vehicle AS quote_no,
         if(lane = 4, 0, coalesce(lag(toll) OVER vehicle, saved_toll, 0)) AS charge
  FROM quotes
  WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, xway, dir, seg)
), run AS (
  SELECT vid, sum(charge) AS charged, arg_max(seg, quote_no) AS seg, arg_max(toll, quote_no) AS toll
  FROM charged
  GROUP BY vid
)
SELECT vid,
       (coalesce(balance, 0) + coalesce(charged, 0))::BIGINT AS balance,
       coalesce(seg, last_seg) AS last_seg,
       coalesce(toll, quoted_toll) AS quoted_toll,
       CASE
         WHEN saved.vid IS NULL THEN 'new'
         WHEN saved.vid IN (SELECT vid FROM priced) THEN 'continued'
         ELSE 'saved'
       END AS origin
FROM vehicle_accounts saved FULL JOIN run USING (vid)
