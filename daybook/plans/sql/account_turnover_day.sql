SELECT * FROM $all_turnover WHERE on_date = DATE '2018-01-16'
