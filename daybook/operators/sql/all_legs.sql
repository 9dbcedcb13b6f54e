-- Both legs of every posting.
SELECT oper_date, loaded_at, 'credit' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM postings
UNION ALL
SELECT oper_date, loaded_at, 'debet', debet_account_rk, debet_amount FROM postings
