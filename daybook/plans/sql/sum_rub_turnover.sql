SELECT account_rk, coalesce(sum(credit_amount_rub), 0) AS credit_amount_rub,
       coalesce(sum(debet_amount_rub), 0) AS debet_amount_rub
FROM $join_day_turnover GROUP BY account_rk
