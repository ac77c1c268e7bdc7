SELECT CASE answer_type
         WHEN 0 THEN concat('0,', vid, ',', time_s, ',', time_s, ',', lav, ',', amount)
         WHEN 1 THEN concat('1,', time_s, ',', time_s, ',', seg)
         WHEN 2 THEN concat('2,', time_s, ',', time_s, ',-1,', qid, ',', amount)
         WHEN 3 THEN concat('3,', time_s, ',', time_s, ',', qid, ',', amount)
       END AS line_text
FROM ${all_answers}
