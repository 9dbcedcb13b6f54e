WITH balances AS $balance_backfill,
islands AS (
    SELECT *, on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INTEGER AS island
    FROM balances WHERE balance_out < 0
), episodes AS (
    SELECT account_rk, min(on_date) AS first_date, max(on_date) AS last_date, count(*) AS day_count,
           min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date
    FROM islands GROUP BY account_rk, island
)
SELECT e.*, (b.balance_out >= 0) IS TRUE AS recovered
FROM episodes e LEFT JOIN balances b ON b.account_rk = e.account_rk AND b.on_date = e.last_date + 1
