SELECT *, row_number() OVER (ORDER BY on_date, account_rk) AS line_no FROM $all_balances ORDER BY line_no
