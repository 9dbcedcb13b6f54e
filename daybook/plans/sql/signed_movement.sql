SELECT on_date, account_rk, side,
       (sign * coalesce(debet_amount - credit_amount, 0))::DECIMAL(38,8) AS movement,
       (sign * coalesce(debet_amount_rub - credit_amount_rub, 0))::DECIMAL(38,8) AS movement_rub
FROM $balance_days JOIN $join_day_turnover USING (on_date, account_rk)
