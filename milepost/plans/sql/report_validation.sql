WITH needs AS (
  SELECT *,
         [time_s, vid] || CASE rec_type
                            WHEN 0 THEN [speed, xway, lane, dir, seg]
                            WHEN 2 THEN [qid]
                            WHEN 3 THEN [qid, xway, day_no]
                            WHEN 4 THEN [qid, xway, s_init, s_end]
                          END AS needed
  FROM car_reports
)
SELECT * EXCLUDE (needed),
       CASE
         WHEN rec_type NOT IN (0, 2, 3, 4) THEN 'unknown_type'
         WHEN list_count(needed) < len(needed) OR list_min(needed) < 0 THEN 'missing_field'
         WHEN rec_type = 0 AND (lane > 4 OR dir > 1 OR seg > 99) THEN 'out_of_range'
         WHEN time_s > arrival_s THEN 'clock_ahead'
       END AS reason
FROM needs
WHERE reason IS NOT NULL
