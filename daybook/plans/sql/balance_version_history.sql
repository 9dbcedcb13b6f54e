-- January's balances worked out anew for every day on which anything could have become known, then cut into runs.
WITH RECURSIVE known_days AS MATERIALIZED (
    SELECT on_date AS known_on FROM $month_days
    UNION
    SELECT loaded_at::DATE FROM postings WHERE loaded_at >= TIMESTAMP '2018-01-01'
), totals AS (
    SELECT known_on, oper_date AS on_date, account_rk,
           coalesce(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23,8) AS credit,
           coalesce(sum(amount) FILTER (side = 'debet'), 0)::DECIMAL(23,8) AS debet
    FROM $all_legs JOIN known_days ON loaded_at::DATE <= known_on
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
    GROUP BY ALL
), turnover AS (
    SELECT known_on, on_date, account_rk, debet - credit AS net,
           (debet * course)::DECIMAL(23,8) - (credit * course)::DECIMAL(23,8) AS net_rub
    FROM totals JOIN $account_day_rates USING (on_date, account_rk)
    WHERE versions <= 1
), movements AS MATERIALIZED (
    SELECT known_on, on_date, account_rk, sign * coalesce(net, 0) AS movement, sign * coalesce(net_rub, 0) AS movement_rub
    FROM (SELECT * FROM $balance_days JOIN known_days ON on_date <= least(known_on, DATE '2018-01-31'))
    LEFT JOIN turnover USING (known_on, on_date, account_rk)
), seed AS (
    SELECT * FROM $opening_balance_seed WHERE on_date = DATE '2017-12-31'
), carried AS (
    SELECT m.known_on, m.on_date, m.account_rk,
           (coalesce(s.balance_out, 0) + m.movement)::DECIMAL(23,8) AS balance_out,
           (coalesce(s.balance_out_rub, 0) + m.movement_rub)::DECIMAL(23,8) AS balance_out_rub
    FROM movements m
    LEFT JOIN seed s ON s.account_rk = m.account_rk AND s.on_date + 1 = m.on_date
    ANTI JOIN movements eve ON eve.known_on = m.known_on AND eve.account_rk = m.account_rk AND eve.on_date + 1 = m.on_date
    UNION ALL
    SELECT m.known_on, m.on_date, m.account_rk,
           coalesce(c.balance_out, 0) + m.movement, coalesce(c.balance_out_rub, 0) + m.movement_rub
    FROM carried c JOIN movements m ON m.known_on = c.known_on AND m.account_rk = c.account_rk AND m.on_date = c.on_date + 1
), changes AS (
    SELECT * FROM carried
    WINDOW versions AS (PARTITION BY on_date, account_rk ORDER BY known_on)
    QUALIFY known_on = on_date
         OR balance_out IS DISTINCT FROM lag(balance_out) OVER versions
         OR balance_out_rub IS DISTINCT FROM lag(balance_out_rub) OVER versions
)
SELECT on_date, account_rk, known_on AS known_from,
       lead(known_on) OVER (PARTITION BY on_date, account_rk ORDER BY known_on) - 1 AS known_to,
       balance_out, balance_out_rub
FROM changes
