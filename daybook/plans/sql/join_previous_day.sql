SELECT d.on_date, d.account_rk, b.balance_out AS previous_balance
FROM $balance_days d LEFT JOIN $all_balances b ON b.account_rk = d.account_rk AND b.on_date + 1 = d.on_date
WHERE d.on_date <= DATE '2018-01-31'
