WITH valid AS (
  SELECT * FROM car_reports EXCEPT SELECT * EXCLUDE (reason) FROM ${report_validation}
), clean AS (
  WITH car_reports AS (SELECT * FROM valid) SELECT 0 AS rec_type, * FROM ${position_dedup}
), billed AS (
  WITH car_reports AS (SELECT * FROM clean) SELECT * FROM ${account_state_upsert}
), cloned AS (
  WITH car_reports AS (SELECT * FROM clean) SELECT vid FROM ${cloned_vehicle_ids}
)
SELECT vid,
       coalesce(saved.balance, 0) AS opening_balance,
       coalesce(billed.balance, 0) - opening_balance AS charged,
       vid IN (SELECT vid FROM cloned) AS held,
       opening_balance + if(vid IN (SELECT vid FROM cloned), 0, charged) AS closing_balance
FROM (SELECT vid FROM vehicle_accounts UNION SELECT vid FROM clean)
LEFT JOIN vehicle_accounts saved USING (vid)
LEFT JOIN billed USING (vid)
