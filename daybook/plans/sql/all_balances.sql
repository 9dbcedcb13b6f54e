-- The balance mart after January's load, seed rows included.
SELECT * FROM $balance_backfill
UNION ALL
SELECT * FROM $opening_balance_seed WHERE on_date NOT IN $month_days
