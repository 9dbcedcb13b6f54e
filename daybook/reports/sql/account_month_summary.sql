WITH days AS (
    SELECT *, CASE WHEN on_date >= DATE '2018-01-01' THEN balance_out_rub END AS rub
    FROM $month_load WHERE on_date BETWEEN DATE '2017-12-31' AND DATE '2018-01-31'
)
SELECT account_rk, max(balance_out_rub) FILTER (on_date = DATE '2017-12-31') AS opening_rub,
       coalesce(sum(debet_amount_rub), 0) AS debet_rub, coalesce(sum(credit_amount_rub), 0) AS credit_rub,
       max(rub) FILTER (on_date = DATE '2018-01-31') AS closing_rub,
       count(*) FILTER (in_turnover) AS active_days, count(rub) AS balance_days,
       min(rub) AS min_rub, max(rub) AS max_rub, sum(rub)::DOUBLE / 31 AS average_rub
FROM days GROUP BY account_rk
