SELECT DISTINCT 'seed' AS load_name, on_date, account_rk, row_count
FROM $seed_rows WHERE row_count > 1 OR on_date IS NULL OR account_rk IS NULL
UNION ALL
SELECT 'turnover', on_date, account_rk, versions
FROM $account_day_totals JOIN $account_day_rates USING (on_date, account_rk)
WHERE versions > 1 AND (credit_amount <> 0 OR debet_amount <> 0)
  AND on_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-07'
UNION ALL
SELECT DISTINCT 'balance', on_date, account_rk, row_count FROM $version_days
WHERE (row_count > 1 OR account_rk IS NULL) AND on_date <= DATE '2018-02-07'
