WITH links AS (
    SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, count(*) AS n
    FROM postings WHERE debet_account_rk <> credit_account_rk AND debet_amount > 0 GROUP BY ALL
)
SELECT a.oper_date, a.payer AS first_account_rk, b.payer AS second_account_rk, c.payer AS third_account_rk,
       a.n + b.n + c.n AS posting_count
FROM links a
JOIN links b ON b.oper_date = a.oper_date AND b.payer = a.payee
JOIN links c ON c.oper_date = a.oper_date AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
