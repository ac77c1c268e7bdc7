SELECT * FROM ${priced_reports}
QUALIFY seg IS DISTINCT FROM lag(seg) OVER (PARTITION BY vid ORDER BY time_s, xway, dir, seg, lane)
