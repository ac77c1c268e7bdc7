SELECT xway, latest_day AS day_no, count(*) AS n_payments, count(DISTINCT vid) AS n_payers
FROM (SELECT *, day_no - unnest([0, 1, 2, 3, 4, 5, 6]) AS latest_day FROM toll_history)
WHERE latest_day BETWEEN 1 AND 63 AND toll > 0 AND vid IS NOT NULL AND xway IS NOT NULL
GROUP BY xway, latest_day
