WITH loaded AS (
    SELECT d.on_date,
           max(start_time) FILTER (table_name = 'dm_account_turnover_f') AS turnover_loaded_at,
           max(start_time) FILTER (table_name = 'dm_account_balance_f') AS balance_loaded_at
    FROM $month_days d LEFT JOIN load_log l ON l.on_date = d.on_date AND status = 'completed'
    GROUP BY d.on_date
), judged AS (
    SELECT *, (
        SELECT count(*) FROM postings WHERE oper_date = on_date AND (loaded_at <= turnover_loaded_at) IS NOT TRUE
    ) AS unseen_postings, lag(balance_loaded_at) OVER (ORDER BY on_date) AS eve_loaded_at
    FROM loaded
)
SELECT * EXCLUDE (eve_loaded_at), turnover_loaded_at IS NULL OR unseen_postings > 0 AS reload_turnover,
       bool_or(
           reload_turnover OR balance_loaded_at IS NULL OR (balance_loaded_at < turnover_loaded_at) IS TRUE
           OR (balance_loaded_at < eve_loaded_at) IS TRUE
       ) OVER (ORDER BY on_date) AS reload_balance
FROM judged
