SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (fault = 'blank') AS n_blank,
       count(*) FILTER (fault = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (fault = 'bad_number') AS n_bad_number,
       count(*) FILTER (fault IS NULL) AS n_accepted,
       min(try_cast(fields[2] AS INT)) FILTER (fault IS NULL) AS first_time_s,
       max(try_cast(fields[2] AS INT)) FILTER (fault IS NULL) AS last_time_s
FROM ${classified_report_lines}
GROUP BY file_name
