WITH RECURSIVE owed AS MATERIALIZED (
    SELECT account_rk, balance_out, row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS n
    FROM $month_balances WHERE side = 'liability'
), accrual AS (
    SELECT DISTINCT account_rk, 0::BIGINT AS n, 0::BIGINT AS earning_days, 0::DECIMAL(23,8) AS interest FROM owed
    UNION ALL
    SELECT o.account_rk, o.n, earning_days + (balance_out + interest > 0)::INTEGER,
           interest + round(greatest(balance_out + interest, 0) * 0.0002, 2)
    FROM accrual a JOIN owed o ON o.account_rk = a.account_rk AND o.n = a.n + 1
)
SELECT account_rk, arg_max(earning_days, n) AS earning_days, arg_max(interest, n) AS interest
FROM accrual GROUP BY account_rk
