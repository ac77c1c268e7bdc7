SELECT fields[1]::INT AS rec_type, fields[2]::INT AS time_s, fields[3]::BIGINT AS vid,
       fields[4]::INT AS speed, fields[5]::BIGINT AS xway, fields[6]::INT AS lane,
       fields[7]::INT AS dir, fields[8]::INT AS seg, fields[9]::INT AS pos,
       fields[10]::BIGINT AS qid, fields[11]::INT AS s_init, fields[12]::INT AS s_end,
       fields[13]::INT AS dow, fields[14]::INT AS tod, fields[15]::INT AS day_no
FROM (SELECT if(fault IS NULL, fields, NULL) AS fields FROM ${classified_report_lines})
WHERE fields IS NOT NULL
