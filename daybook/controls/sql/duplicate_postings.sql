SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       count(*) AS copies, count(DISTINCT loaded_at) AS arrivals,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       sum(credit_amount) - credit_amount AS excess_credit, sum(debet_amount) - debet_amount AS excess_debet
FROM postings
GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
HAVING count(*) > 1
