SELECT oper_date, side, l.account_rk, amount, currency_rk, reduced_course,
       (amount * coalesce(course, 1)::DECIMAL(14,8))::DECIMAL(38,8) AS amount_rub
FROM $all_legs l LEFT JOIN $account_day_rates r ON r.on_date = l.oper_date AND r.account_rk = l.account_rk
