WITH car_reports AS ${timely_reports}
SELECT *, (sum(charge) OVER (PARTITION BY vid ORDER BY time_s, xway, dir, seg))::BIGINT AS balance
FROM ${charged_notifications}
