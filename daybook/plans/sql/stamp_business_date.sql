SELECT DATE '2018-01-16' AS on_date, account_rk, currency_rk, char_type FROM $filter_valid_closed
