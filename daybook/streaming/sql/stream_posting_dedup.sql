SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM postings
