SELECT account_rk, side, balance_out_rub, row_number() OVER ranking AS place,
       sum(balance_out_rub) OVER ranking AS running_rub,
       running_rub::DOUBLE / (sum(balance_out_rub) OVER (PARTITION BY side))::DOUBLE AS running_share
FROM $month_balances
WHERE on_date = DATE '2018-01-31' AND balance_out_rub > 0
WINDOW ranking AS (PARTITION BY side ORDER BY balance_out_rub DESC, account_rk)
