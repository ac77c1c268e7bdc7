WITH live AS ${stream_all_answers},
complete AS ${all_answers},
verdicts AS (
  SELECT answer_type, 'confirmed' AS verdict FROM (FROM live INTERSECT ALL FROM complete)
  UNION ALL
  SELECT answer_type, 'wrong' FROM (FROM live EXCEPT ALL FROM complete)
  UNION ALL
  SELECT answer_type, 'missing' FROM (FROM complete EXCEPT ALL FROM live)
)
SELECT answer_type,
       count(*) FILTER (verdict = 'confirmed') AS n_confirmed,
       count(*) FILTER (verdict = 'wrong') AS n_wrong,
       count(*) FILTER (verdict = 'missing') AS n_missing
FROM verdicts
GROUP BY answer_type
