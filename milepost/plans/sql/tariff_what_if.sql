WITH quotes AS (
  SELECT vid, tolls.xway, nov, lav, in_zone, unnest([40, 50, 60]) AS nov_limit
  FROM ${toll_assessments} paid
  JOIN ${segment_tolls} tolls
    ON tolls.xway = quote_xway AND tolls.dir = quote_dir AND tolls.seg = quote_seg
   AND window_end = floor(quote_time_s / 60) * 60 + 60
), repriced AS (
  SELECT *,
         if(nov > nov_limit AND lav < lav_limit AND NOT in_zone,
            2 * (nov - nov_limit) * (nov - nov_limit), 0) AS charge
  FROM (SELECT *, unnest([30, 40, 50]) AS lav_limit FROM quotes)
)
SELECT nov_limit, lav_limit, xway,
       count(*) FILTER (charge > 0) AS n_tolls,
       count(DISTINCT vid) FILTER (charge > 0) AS n_payers,
       sum(charge)::BIGINT AS revenue
FROM repriced
GROUP BY ALL
