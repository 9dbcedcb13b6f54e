WITH known AS (
    SELECT * FROM postings WHERE loaded_at < TIMESTAMP '2018-02-01'
), closed AS (
    WITH postings AS (FROM known) SELECT * FROM $balance_backfill
)
SELECT on_date, account_rk, o.balance_out AS old_balance_out, n.balance_out,
       o.balance_out_rub AS old_balance_out_rub, n.balance_out_rub
FROM closed o JOIN $balance_backfill n USING (on_date, account_rk)
WHERE o.balance_out IS DISTINCT FROM n.balance_out OR o.balance_out_rub IS DISTINCT FROM n.balance_out_rub
