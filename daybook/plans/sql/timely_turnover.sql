-- January's turnover from the postings that arrived by the end of their business day.
WITH timely AS (SELECT * FROM postings WHERE loaded_at::DATE <= oper_date)
SELECT * FROM (WITH postings AS (FROM timely) SELECT * FROM $turnover_backfill)
