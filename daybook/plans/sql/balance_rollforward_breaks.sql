-- Only the day after the reloaded one can break, and it should hold what a fresh load gives it.
SELECT on_date, account_rk, stale.balance_out, fresh.balance_out::DECIMAL(38,8) AS expected_out,
       stale.balance_out_rub, fresh.balance_out_rub::DECIMAL(38,8) AS expected_out_rub
FROM $day_rerun stale JOIN $balance_backfill fresh USING (on_date, account_rk)
WHERE on_date = DATE '2018-01-17'
  AND (stale.balance_out <> fresh.balance_out OR stale.balance_out_rub <> fresh.balance_out_rub)
