SELECT account_rk, currency_rk, char_type, data_actual_date, data_actual_end_date FROM accounts
