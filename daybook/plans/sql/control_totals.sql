-- Rows and roubles per mart and stored day after January's load.
SELECT 'dm_account_turnover_f' AS table_name, on_date, count(*) AS row_count,
       sum(credit_amount_rub + debet_amount_rub) AS total_rub
FROM $turnover_backfill GROUP BY on_date
UNION ALL
SELECT 'dm_account_balance_f', on_date, count(*), coalesce(sum(balance_out_rub), 0)
FROM $all_balances GROUP BY on_date
