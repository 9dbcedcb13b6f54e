SELECT * FROM $all_balances WHERE account_rk = 13631 ORDER BY on_date
