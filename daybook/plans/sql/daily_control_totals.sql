-- The control totals from the seed date to the end of January, empty days too.
WITH grid AS (
    SELECT unnest(['dm_account_turnover_f', 'dm_account_balance_f']) AS table_name,
           DATE '2017-12-31' + range::INTEGER AS on_date
    FROM range(32)
)
SELECT table_name, on_date, coalesce(row_count, 0) AS row_count, coalesce(total_rub, 0) AS total_rub
FROM grid LEFT JOIN $control_totals USING (table_name, on_date)
