SELECT vid, day_no, xway, toll
FROM ${classified_history_lines}
QUALIFY count(fault) OVER (PARTITION BY file_name) = 0
