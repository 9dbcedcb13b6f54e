WITH t AS (
    SELECT * FROM $all_turnover WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-07'
), b AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub FROM $carried_balances WHERE on_date <= DATE '2018-02-07'
    UNION ALL
    SELECT * FROM $opening_balance_seed WHERE on_date NOT BETWEEN DATE '2018-01-01' AND DATE '2018-02-07'
)
SELECT on_date, account_rk, t.on_date IS NOT NULL AS in_turnover, b.on_date IS NOT NULL AS in_balance,
       credit_amount, credit_amount_rub, debet_amount, debet_amount_rub, balance_out, balance_out_rub
FROM t FULL JOIN b USING (on_date, account_rk)
