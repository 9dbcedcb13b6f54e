WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY credit_account_rk, debet_account_rk, credit_amount, debet_amount ORDER BY oper_date
    ) AS n
    FROM postings
    WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
)
SELECT r.credit_account_rk, r.debet_account_rk, r.credit_amount, r.debet_amount, r.n AS reversal_no,
       r.oper_date AS reversal_date, o.oper_date AS original_date, (r.oper_date - o.oper_date)::INTEGER AS days_after
FROM numbered r
LEFT JOIN numbered o
  ON o.credit_account_rk = r.credit_account_rk AND o.debet_account_rk = r.debet_account_rk
 AND o.credit_amount = -r.credit_amount AND o.debet_amount = -r.debet_amount AND o.n = r.n
WHERE r.credit_amount < 0 AND r.debet_amount < 0
