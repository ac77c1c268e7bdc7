SELECT * FROM car_reports WHERE arrival_s::BIGINT - time_s BETWEEN 0 AND 30
