WITH sorted AS (
    SELECT on_date, side, count(*) AS n, list(balance_out_rub ORDER BY balance_out_rub) AS rub
    FROM $month_balances WHERE balance_out_rub IS NOT NULL GROUP BY on_date, side
)
SELECT on_date, side, n AS account_count,
       rub[(10 * n + 99) // 100] AS p10_rub, rub[(50 * n + 99) // 100] AS p50_rub,
       rub[(90 * n + 99) // 100] AS p90_rub, rub[(99 * n + 99) // 100] AS p99_rub
FROM sorted
