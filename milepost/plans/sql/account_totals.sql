SELECT vid, count(*) AS n_quotes, sum(charge)::BIGINT AS total_charged
FROM ${charged_notifications}
GROUP BY vid
