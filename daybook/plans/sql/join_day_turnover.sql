SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub
FROM $balance_days LEFT JOIN $all_turnover USING (on_date, account_rk)
WHERE on_date <= DATE '2018-01-31'
