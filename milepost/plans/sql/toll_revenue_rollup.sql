SELECT CASE grouping(quote_xway, quote_dir, quote_seg)
         WHEN 0 THEN 'segment' WHEN 1 THEN 'direction' WHEN 3 THEN 'expressway' ELSE 'network'
       END AS grain,
       coalesce(quote_xway, -1) AS xway,
       coalesce(quote_dir, -1) AS dir,
       coalesce(quote_seg, -1) AS seg,
       count(*) AS n_tolls, count(DISTINCT vid) AS n_payers,
       coalesce(sum(charge), 0)::BIGINT AS revenue
FROM ${toll_assessments}
WHERE charge > 0
GROUP BY ROLLUP (quote_xway, quote_dir, quote_seg)
