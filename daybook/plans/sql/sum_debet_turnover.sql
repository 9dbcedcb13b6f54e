SELECT oper_date AS on_date, account_rk, sum(amount) AS debet_amount
FROM $all_legs WHERE side = 'debet' AND oper_date IN $month_days GROUP BY ALL
