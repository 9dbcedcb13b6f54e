SELECT on_date, r.account_rk,
       sum(amount) FILTER (side = 'credit') AS credit_amount, sum(amount) FILTER (side = 'debet') AS debet_amount,
       reduced_course
FROM $account_day_rates r JOIN $all_legs l ON l.oper_date = r.on_date AND l.account_rk = r.account_rk
WHERE on_date IN $month_days
GROUP BY ALL
