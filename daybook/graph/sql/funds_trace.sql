-- A breadth-first search over the states (account, day of arrival).
WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT DISTINCT debet_account_rk AS payer, credit_account_rk AS payee, oper_date
    FROM postings WHERE debet_account_rk <> credit_account_rk AND debet_amount > 0 AND oper_date IN $month_days
), arrivals(account_rk, arrived, hops) USING KEY (account_rk, arrived) AS (
    SELECT DISTINCT payee, oper_date, 1 FROM transfers ANTI JOIN accounts ON accounts.account_rk = payer
    UNION ALL
    SELECT DISTINCT payee, oper_date, a.hops + 1
    FROM arrivals a
    JOIN transfers ON payer = a.account_rk AND oper_date >= a.arrived
    ANTI JOIN recurring.arrivals seen ON seen.account_rk = payee AND seen.arrived = oper_date
)
SELECT account_rk, min(arrived) AS first_reached, min(hops) AS min_hops
FROM arrivals SEMI JOIN accounts USING (account_rk)
GROUP BY account_rk
