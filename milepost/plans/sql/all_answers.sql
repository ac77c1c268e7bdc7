SELECT answer_type, time_s, vid, seg, qid, lav, amount
FROM (
  SELECT 0 AS answer_type, time_s, vid, seg, lav, toll AS amount FROM ${toll_notifications}
  UNION ALL BY NAME
  SELECT 1 AS answer_type, time_s, vid, seg FROM ${accident_alerts}
  UNION ALL BY NAME
  SELECT 2 AS answer_type, time_s, vid, qid, balance AS amount FROM ${account_balance}
  UNION ALL BY NAME
  SELECT 3 AS answer_type, time_s, vid, qid, expenditure AS amount FROM ${daily_expenditure}
)
