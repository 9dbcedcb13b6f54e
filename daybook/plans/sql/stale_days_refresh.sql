WITH plan AS MATERIALIZED $reload_plan, known AS MATERIALIZED (
    SELECT p.* FROM postings p JOIN plan ON oper_date = on_date AND loaded_at <= turnover_loaded_at
), stale AS MATERIALIZED (
    WITH postings AS (FROM known) SELECT * FROM $month_load
), fresh AS MATERIALIZED $month_load, days AS (
    SELECT 'dm_account_turnover_f' AS table_name, on_date, reload_turnover OR on_date = DATE '2018-01-17' AS reloaded,
           turnover_loaded_at IS NOT NULL AND on_date <> DATE '2018-01-17' AS was_stored
    FROM plan
    UNION ALL
    SELECT 'dm_account_balance_f', on_date, reload_balance OR on_date >= DATE '2018-01-17',
           balance_loaded_at IS NOT NULL AND on_date <> DATE '2018-01-17'
    FROM plan
), states AS (
    SELECT *, false AS is_new FROM stale UNION ALL SELECT *, true FROM fresh
), mart_rows AS (
    SELECT 'dm_account_turnover_f' AS table_name, on_date, account_rk, is_new, credit_amount_rub + debet_amount_rub AS rub,
           [credit_amount, credit_amount_rub, debet_amount, debet_amount_rub]::VARCHAR AS amounts
    FROM states WHERE in_turnover
    UNION ALL
    SELECT 'dm_account_balance_f', on_date, account_rk, is_new, balance_out_rub, [balance_out, balance_out_rub]::VARCHAR
    FROM states WHERE in_balance
), compared AS (
    SELECT table_name, on_date, count(*) = 1 OR min(amounts) <> max(amounts) AS changed, bool_or(is_new) AS is_stored,
           sum(rub) FILTER (is_new) AS rub
    FROM mart_rows JOIN days USING (table_name, on_date)
    WHERE is_new OR was_stored
    GROUP BY table_name, on_date, account_rk
)
SELECT table_name, on_date, reloaded, count(*) FILTER (changed) AS changed_rows, count(*) FILTER (is_stored) AS row_count,
       coalesce(sum(rub), 0)::DECIMAL(38,8) AS total_rub
FROM days LEFT JOIN compared USING (table_name, on_date)
GROUP BY table_name, on_date, reloaded
