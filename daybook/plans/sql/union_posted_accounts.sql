SELECT DISTINCT oper_date AS on_date, account_rk FROM $all_legs WHERE oper_date IN $month_days
