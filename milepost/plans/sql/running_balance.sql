SELECT vid, (row_number() OVER vehicle)::INT AS charge_no, time_s, charge,
       (sum(charge) OVER vehicle)::BIGINT AS balance
FROM ${toll_assessments}
WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, xway, dir, seg)
