SELECT * FROM $turnover_backfill
