SELECT * FROM car_reports
WHERE rec_type = 0
  AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL
  AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL
