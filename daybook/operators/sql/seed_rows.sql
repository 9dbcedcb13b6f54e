-- Every opening row, once for each quote whose interval holds the seed date.
WITH holding AS (
    SELECT currency_rk, reduced_course FROM rates
    WHERE data_actual_date <= DATE '2017-12-31' AND data_actual_end_date >= DATE '2017-12-31'
)
SELECT on_date, account_rk, balance_out,
       (balance_out * coalesce(reduced_course, 1)::DECIMAL(14,8))::DECIMAL(38,8) AS balance_out_rub,
       count(*) OVER (PARTITION BY on_date, account_rk) AS row_count
FROM opening LEFT JOIN holding USING (currency_rk)
