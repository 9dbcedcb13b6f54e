SELECT * FROM accounts WHERE data_actual_date <= DATE '2018-01-16' AND data_actual_end_date >= DATE '2018-01-16'
