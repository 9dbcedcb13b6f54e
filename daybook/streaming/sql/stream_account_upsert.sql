SELECT account_rk, data_actual_date, update_id, currency_rk, char_type, data_actual_end_date
FROM account_updates
WHERE account_rk IS NOT NULL AND data_actual_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_rk, data_actual_date ORDER BY update_id DESC) = 1
