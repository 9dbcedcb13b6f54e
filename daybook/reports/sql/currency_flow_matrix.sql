SELECT oper_date - (isodow(oper_date) - 1)::INTEGER AS week_start, debet_currency_rk, credit_currency_rk,
       count(*) AS posting_count, sum(debet_amount) AS debet_amount, sum(credit_amount) AS credit_amount,
       sum(credit_amount)::DOUBLE / nullif(sum(debet_amount), 0)::DOUBLE AS implied_rate
FROM $valued_postings
WHERE oper_date IS NOT NULL AND credit_amount IS NOT NULL AND debet_amount IS NOT NULL
GROUP BY week_start, debet_currency_rk, credit_currency_rk
