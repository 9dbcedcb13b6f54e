SELECT 'dm_account_balance_f' AS table_name, on_date, count(*) AS row_count,
       coalesce(sum(balance_out_rub), 0) AS total_rub
FROM $opening_balance_seed GROUP BY on_date
