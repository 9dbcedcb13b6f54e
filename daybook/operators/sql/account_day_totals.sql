-- Both sides' totals per business day and account.
SELECT oper_date AS on_date, account_rk,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_amount,
       coalesce(sum(amount) FILTER (side = 'debet'), 0) AS debet_amount
FROM $all_legs
WHERE oper_date IS NOT NULL AND account_rk IS NOT NULL
GROUP BY oper_date, account_rk
