SELECT * FROM $balance_backfill WHERE on_date = DATE '2018-01-16'
