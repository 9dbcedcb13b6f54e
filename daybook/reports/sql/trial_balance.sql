SELECT on_date, CASE grouping(side, currency_rk) WHEN 0 THEN 'currency' WHEN 1 THEN 'side' ELSE 'day' END AS grain,
       side, currency_rk, count(*) AS account_count,
       coalesce(sum(debet_amount_rub), 0) AS debet_rub, coalesce(sum(credit_amount_rub), 0) AS credit_rub,
       coalesce(sum(balance_out_rub), 0) AS balance_rub, coalesce(sum(sign * balance_out_rub), 0) AS net_rub
FROM $month_balances LEFT JOIN $turnover_backfill USING (on_date, account_rk)
GROUP BY on_date, ROLLUP (side, currency_rk)
