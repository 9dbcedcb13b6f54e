-- The turnover of every date, without repeated keys.
SELECT on_date, account_rk,
       credit_amount::DECIMAL(23,8) AS credit_amount,
       (credit_amount::DECIMAL(23,8) * course)::DECIMAL(23,8) AS credit_amount_rub,
       debet_amount::DECIMAL(23,8) AS debet_amount,
       (debet_amount::DECIMAL(23,8) * course)::DECIMAL(23,8) AS debet_amount_rub
FROM $account_day_totals JOIN $account_day_rates USING (on_date, account_rk)
WHERE versions <= 1 AND (credit_amount <> 0 OR debet_amount <> 0)
