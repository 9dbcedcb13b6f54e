WITH balances AS (
    SELECT * FROM $all_balances WHERE on_date BETWEEN DATE '2017-12-31' AND DATE '2018-01-31'
)
SELECT b.*, if(n.on_date IS NULL, 'no_row', 'null_balance') AS reason, (
    SELECT min(l.on_date) FROM balances l
    WHERE l.account_rk = b.account_rk AND l.on_date > b.on_date AND l.balance_out IS NOT NULL
) AS resumed_on
FROM balances b LEFT JOIN balances n ON n.account_rk = b.account_rk AND n.on_date = b.on_date + 1
WHERE b.on_date < DATE '2018-01-31' AND (b.balance_out <> 0 OR b.balance_out_rub <> 0) AND n.balance_out IS NULL
