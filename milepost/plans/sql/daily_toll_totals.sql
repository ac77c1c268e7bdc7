SELECT vid, day_no, xway, coalesce(sum(toll), 0)::BIGINT AS total_toll
FROM toll_history
WHERE vid IS NOT NULL AND day_no IS NOT NULL AND xway IS NOT NULL
GROUP BY ALL
