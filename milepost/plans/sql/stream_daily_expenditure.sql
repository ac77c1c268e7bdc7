SELECT * FROM ${daily_expenditure}
