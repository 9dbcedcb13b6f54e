-- The balances from 1 January to 9 February 2018, worked out one day after another, without bad keys.
WITH RECURSIVE movements AS MATERIALIZED (
    SELECT d.*,
           sign * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)) AS movement,
           sign * (coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0)) AS movement_rub
    FROM $balance_days d LEFT JOIN $all_turnover USING (on_date, account_rk)
), seed AS (
    SELECT * FROM $opening_balance_seed WHERE on_date = DATE '2017-12-31'
), carried AS (
    SELECT m.on_date, m.account_rk,
           (coalesce(s.balance_out, 0) + m.movement)::DECIMAL(23,8) AS balance_out,
           (coalesce(s.balance_out_rub, 0) + m.movement_rub)::DECIMAL(23,8) AS balance_out_rub,
           m.side, m.sign, m.currency_rk
    FROM movements m
    LEFT JOIN seed s ON s.account_rk = m.account_rk AND s.on_date + 1 = m.on_date
    ANTI JOIN movements eve ON eve.account_rk = m.account_rk AND eve.on_date + 1 = m.on_date
    UNION ALL
    SELECT m.on_date, m.account_rk,
           coalesce(c.balance_out, 0) + m.movement, coalesce(c.balance_out_rub, 0) + m.movement_rub,
           m.side, m.sign, m.currency_rk
    FROM carried c JOIN movements m ON m.account_rk = c.account_rk AND m.on_date = c.on_date + 1
)
SELECT * FROM carried
