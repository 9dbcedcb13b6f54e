SELECT * FROM $timely_turnover WHERE on_date <> DATE '2018-01-16'
UNION ALL
SELECT * FROM $account_turnover_day
