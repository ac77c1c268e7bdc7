SELECT time_s, qid, floor(arrival_s / 900)::INTEGER AS delivery_no
FROM ${timely_reports}
WHERE rec_type = 3
