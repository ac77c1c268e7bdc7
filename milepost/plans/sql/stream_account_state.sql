WITH car_reports AS ${timely_reports}
SELECT * EXCLUDE (origin) FROM ${account_state_upsert}
