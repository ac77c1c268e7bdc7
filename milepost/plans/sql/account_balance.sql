WITH charges AS ${toll_assessments}
SELECT vid, time_s, qid,
       (SELECT coalesce(sum(charge), 0)::BIGINT
        FROM charges
        WHERE charges.vid = request.vid AND charges.time_s <= request.time_s) AS balance
FROM car_reports request
WHERE rec_type = 2
