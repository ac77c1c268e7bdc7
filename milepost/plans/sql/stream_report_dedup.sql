SELECT DISTINCT * EXCLUDE (arrival_s) FROM ${timely_reports}
