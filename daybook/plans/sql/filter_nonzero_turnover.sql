SELECT * FROM $account_day_totals WHERE on_date IN $month_days AND NOT (credit_amount = 0 AND debet_amount = 0)
