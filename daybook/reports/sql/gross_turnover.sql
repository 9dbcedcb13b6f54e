SELECT on_date, account_rk, (credit_amount_rub + debet_amount_rub)::DECIMAL(38,8) AS gross_rub FROM $turnover_backfill
