SELECT 'positions' AS routed_to, time_s, vid, speed, xway, lane, dir, seg
FROM ${positions}
UNION ALL BY NAME
SELECT 'zero_speed' AS routed_to, time_s, vid, speed, xway, lane, dir, seg
FROM ${positions} WHERE speed = 0
UNION ALL BY NAME
SELECT 'balance_requests' AS routed_to, time_s, vid, qid
FROM car_reports WHERE rec_type = 2
UNION ALL BY NAME
SELECT 'expenditure_requests' AS routed_to, time_s, vid, qid, xway, day_no
FROM car_reports WHERE rec_type = 3
