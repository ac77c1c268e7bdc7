WITH split AS (SELECT *, string_split(line_text, ',') AS fields FROM report_lines)
SELECT *,
       CASE
         WHEN regexp_full_match(line_text, ' *') THEN 'blank'
         WHEN len(fields) <> 15 THEN 'wrong_width'
         WHEN list_bool_or(list_transform(fields, lambda field, place:
                NOT regexp_full_match(field, '[+-]?[0-9]+')
                OR try_cast(field AS BIGINT) IS NULL
                OR place NOT IN (3, 5, 10) AND try_cast(field AS INT) IS NULL)) THEN 'bad_number'
       END AS fault
FROM split
