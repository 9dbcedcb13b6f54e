SELECT * FROM $balance_backfill
