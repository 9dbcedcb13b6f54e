SELECT currency_rk,
       CASE WHEN versions = 0 THEN 'no_version' WHEN currency_rk IS NULL THEN 'no_currency'
            WHEN rate_date IS NULL THEN 'no_rate' WHEN reduced_course IS NULL THEN 'null_rate'
            WHEN quoted_until < on_date THEN 'expired' ELSE 'current' END AS reason,
       count(*) AS turnover_rows, count(DISTINCT account_rk) AS account_count,
       sum(credit_amount + debet_amount) AS gross_amount, sum(credit_amount_rub + debet_amount_rub) AS gross_amount_rub
FROM $turnover_backfill JOIN $account_day_rates USING (on_date, account_rk)
GROUP BY ALL
