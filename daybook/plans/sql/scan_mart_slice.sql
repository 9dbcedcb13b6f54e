SELECT * FROM $account_turnover_day
