SELECT on_date, account_rk, versions, currency_rk, reduced_course
FROM $account_day_rates WHERE versions > 0 AND on_date IN $month_days
