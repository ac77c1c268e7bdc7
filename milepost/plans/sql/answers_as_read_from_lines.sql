-- Only a toll notification's line names the vehicle, and only an alert's names the segment.
SELECT * REPLACE (if(answer_type = 0, vid, NULL) AS vid, if(answer_type = 1, seg, NULL) AS seg)
FROM ${all_answers}
