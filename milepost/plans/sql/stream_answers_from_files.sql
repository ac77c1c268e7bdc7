WITH report_lines AS (
  SELECT * FROM report_lines
  WHERE arrival_s::BIGINT - try_cast(split_part(line_text, ',', 2) AS INT) BETWEEN 0 AND 30
)
SELECT * FROM ${answers_from_files}
