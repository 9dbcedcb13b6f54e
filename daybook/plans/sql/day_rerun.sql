-- A reload does not cascade: balances after the reloaded day are those of the first run.
WITH known AS (
    SELECT * FROM postings WHERE oper_date <> DATE '2018-01-16' OR loaded_at < TIMESTAMP '2018-01-17'
), first_run AS (
    WITH postings AS (FROM known) SELECT * FROM $balance_backfill WHERE on_date > DATE '2018-01-16'
)
SELECT m.* REPLACE (
    CASE WHEN f.on_date IS NULL THEN m.balance_out ELSE f.balance_out END AS balance_out,
    CASE WHEN f.on_date IS NULL THEN m.balance_out_rub ELSE f.balance_out_rub END AS balance_out_rub
)
FROM $month_load m LEFT JOIN first_run f USING (on_date, account_rk)
