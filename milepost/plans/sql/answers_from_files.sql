WITH car_reports AS ${report_file_load},
     toll_history AS ${accepted_history_lines}
SELECT * FROM ${answers_as_read_from_lines}
