SELECT file_name, line_text,
       try_cast(split_part(line_text, ',', 1) AS BIGINT) AS vid,
       try_cast(split_part(line_text, ',', 2) AS INT) AS day_no,
       try_cast(split_part(line_text, ',', 3) AS BIGINT) AS xway,
       try_cast(split_part(line_text, ',', 4) AS INT) AS toll,
       CASE
         WHEN regexp_full_match(line_text, ' *') THEN 'blank'
         WHEN len(string_split(line_text, ',')) <> 4 THEN 'wrong_width'
         WHEN NOT regexp_full_match(line_text, '[+-]?[0-9]+(,[+-]?[0-9]+){3}')
           OR vid IS NULL OR day_no IS NULL OR xway IS NULL OR toll IS NULL THEN 'bad_number'
       END AS fault
FROM history_lines
