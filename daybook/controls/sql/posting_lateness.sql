WITH delayed AS (
    SELECT oper_date, side, account_rk, (loaded_at::DATE - oper_date)::INTEGER AS delay
    FROM $all_legs WHERE oper_date IS NOT NULL
)
SELECT oper_date, count(*) // 2 AS posting_count,
       count(*) FILTER (delay < 0) // 2 AS early_count, count(*) FILTER (delay > 0) // 2 AS late_count,
       (list(delay ORDER BY delay) FILTER (side = 'debet'))[(99 * posting_count + 99) // 100] AS p99_delay,
       max(delay) AS max_delay, count(DISTINCT account_rk) FILTER (delay > 0) AS late_accounts
FROM delayed GROUP BY oper_date
