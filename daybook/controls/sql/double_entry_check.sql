SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CASE WHEN oper_date IS NULL THEN 'no_date'
            WHEN credit_account_rk IS NULL OR debet_account_rk IS NULL THEN 'no_account'
            WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'no_amount'
            WHEN credit_currency_rk = debet_currency_rk AND credit_amount <> debet_amount THEN 'amounts_differ'
            WHEN abs(debet_rub - credit_rub) * 100 > greatest(100, abs(debet_rub), abs(credit_rub)) THEN 'value_differs'
       END AS fault,
       debet_rub - credit_rub AS imbalance_rub
FROM $valued_postings
WHERE fault IS NOT NULL
