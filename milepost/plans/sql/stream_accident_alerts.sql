WITH car_reports AS ${timely_reports}
SELECT * FROM ${accident_alerts}
