WITH snapshot AS (
    SELECT account_rk, count(*) AS n, min(currency_rk) AS currency_rk, min(balance_out) AS balance_out
    FROM opening WHERE on_date = DATE '2017-12-31' AND account_rk IS NOT NULL GROUP BY account_rk
), in_force AS (
    SELECT account_rk, count(*) AS n, min(currency_rk) AS currency_rk
    FROM accounts
    WHERE data_actual_date <= DATE '2017-12-31' AND (data_actual_end_date < DATE '2017-12-31') IS NOT TRUE
      AND account_rk IS NOT NULL
    GROUP BY account_rk
)
SELECT account_rk,
       CASE WHEN s.n > 1 OR v.n > 1 THEN 'repeated' WHEN v.n IS NULL THEN 'no_account'
            WHEN s.n IS NULL THEN 'no_opening' WHEN s.balance_out IS NULL THEN 'null_balance'
            WHEN s.currency_rk IS DISTINCT FROM v.currency_rk THEN 'currency_differs' END AS finding,
       coalesce(s.n, 0) AS opening_rows, coalesce(v.n, 0) AS version_rows,
       CASE WHEN s.n = 1 THEN s.currency_rk END AS opening_currency_rk,
       CASE WHEN v.n = 1 THEN v.currency_rk END AS account_currency_rk,
       CASE WHEN s.n = 1 THEN s.balance_out END AS balance_out
FROM snapshot s FULL JOIN in_force v USING (account_rk)
WHERE finding IS NOT NULL
