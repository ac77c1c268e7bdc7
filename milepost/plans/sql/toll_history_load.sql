SELECT vid, day_no, xway, count(*) AS n_tolls, sum(toll)::BIGINT AS total_toll
FROM ${accepted_history_lines}
GROUP BY ALL
