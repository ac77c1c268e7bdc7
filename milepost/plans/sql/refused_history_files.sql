SELECT file_name,
       count(*) FILTER (fault = 'blank') AS n_blank,
       count(*) FILTER (fault = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (fault = 'bad_number') AS n_bad_number,
       max(line_text) AS example
FROM ${classified_history_lines}
WHERE fault IS NOT NULL
GROUP BY file_name
