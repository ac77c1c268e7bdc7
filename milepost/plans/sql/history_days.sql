WITH entries AS (SELECT * FROM toll_history WHERE xway IS NOT NULL AND day_no BETWEEN 1 AND 69)
SELECT xway, day_no, count(entries.xway) AS n_entries, coalesce(sum(toll), 0)::BIGINT AS revenue
FROM (SELECT xway, unnest(generate_series(1, 69))::INT AS day_no FROM entries GROUP BY xway) days
LEFT JOIN entries USING (xway, day_no)
GROUP BY ALL
