WITH open_accounts AS (
    SELECT DISTINCT account_rk FROM accounts
    WHERE data_actual_date <= DATE '2018-01-31' AND (data_actual_end_date < DATE '2018-01-31') IS NOT TRUE
      AND account_rk IS NOT NULL
), moved AS (
    SELECT * FROM $all_legs WHERE amount <> 0 AND oper_date <= DATE '2018-01-31'
)
SELECT account_rk, max(oper_date) AS last_movement, (DATE '2018-01-31' - last_movement)::INTEGER AS idle_days
FROM open_accounts LEFT JOIN moved USING (account_rk)
GROUP BY account_rk
HAVING count(*) FILTER (oper_date >= DATE '2018-01-11') = 0
