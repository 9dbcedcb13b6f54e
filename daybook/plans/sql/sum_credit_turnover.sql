SELECT oper_date AS on_date, account_rk, sum(amount) AS credit_amount
FROM $all_legs WHERE side = 'credit' AND oper_date IN $month_days GROUP BY ALL
