SELECT vid, time_s, qid, xway, day_no, coalesce(total_toll, 0) AS expenditure
FROM car_reports
LEFT JOIN ${daily_toll_totals} totals USING (vid, day_no, xway)
WHERE rec_type = 3
