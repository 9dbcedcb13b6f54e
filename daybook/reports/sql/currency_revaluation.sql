SELECT account_rk, side, currency_rk, balance_out, balance_out_rub,
       coalesce(applied_course, 1)::DECIMAL(14,8) AS closing_course,
       (balance_out * closing_course)::DECIMAL(38,8) AS revalued_rub,
       sign * (revalued_rub - balance_out_rub) AS gain_rub
FROM $month_balances LEFT JOIN $daily_rate_calendar USING (on_date, currency_rk)
WHERE on_date = DATE '2018-01-31' AND balance_out IS NOT NULL
