WITH stranded AS (
    SELECT t.*, CASE
        WHEN b.on_date IS NOT NULL THEN 'unknown_side'
        WHEN NOT EXISTS (FROM accounts a WHERE a.account_rk = t.account_rk) THEN 'unknown_account'
        WHEN EXISTS (
            FROM accounts a
            WHERE a.account_rk = t.account_rk AND data_actual_end_date IS NULL AND data_actual_date <= t.on_date
        ) THEN 'open_ended'
        ELSE 'not_valid'
    END AS reason
    FROM $turnover_backfill t LEFT JOIN $balance_backfill b USING (on_date, account_rk)
    WHERE b.balance_out IS NULL
)
SELECT account_rk, reason, count(*) AS turnover_days, min(on_date) AS first_date, max(on_date) AS last_date,
       sum(credit_amount_rub) AS credit_amount_rub, sum(debet_amount_rub) AS debet_amount_rub
FROM stranded GROUP BY account_rk, reason
