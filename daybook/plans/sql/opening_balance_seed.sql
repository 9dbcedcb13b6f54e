SELECT on_date, account_rk, balance_out, balance_out_rub::DECIMAL(23,8) AS balance_out_rub
FROM $seed_rows
WHERE row_count = 1 AND on_date IS NOT NULL AND account_rk IS NOT NULL
