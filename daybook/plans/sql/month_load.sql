SELECT on_date, account_rk, t.on_date IS NOT NULL AS in_turnover, b.on_date IS NOT NULL AS in_balance,
       credit_amount, credit_amount_rub, debet_amount, debet_amount_rub, balance_out, balance_out_rub
FROM $turnover_backfill t FULL JOIN $all_balances b USING (on_date, account_rk)
