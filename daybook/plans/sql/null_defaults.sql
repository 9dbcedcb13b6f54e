SELECT on_date, account_rk, credit_amount, debet_amount, course AS reduced_course
FROM $account_day_totals JOIN $account_day_rates USING (on_date, account_rk)
WHERE on_date IN $month_days
