WITH laid_out AS (
    SELECT sum(debet_rub) OVER (
               ORDER BY oper_date, loaded_at, debet_account_rk NULLS FIRST, credit_account_rk NULLS FIRST,
                        debet_amount, credit_amount NULLS FIRST
               ROWS UNBOUNDED PRECEDING
           ) AS running_rub,
           oper_date, debet_account_rk, credit_account_rk, debet_amount, debet_rub AS value_rub
    FROM $valued_postings WHERE debet_rub > 0 AND oper_date IN $month_days
)
SELECT *, (floor(running_rub)::HUGEINT // 1000000 - floor(running_rub - value_rub)::HUGEINT // 1000000)::BIGINT AS hits
FROM laid_out WHERE hits > 0
