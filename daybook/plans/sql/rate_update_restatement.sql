WITH merged AS $merged_rates,
restated AS (WITH rates AS (FROM merged) SELECT * FROM $turnover_backfill)
SELECT on_date, account_rk, o.credit_amount_rub AS old_credit_amount_rub, n.credit_amount_rub,
       o.debet_amount_rub AS old_debet_amount_rub, n.debet_amount_rub
FROM $turnover_backfill o JOIN restated n USING (on_date, account_rk)
WHERE o.credit_amount_rub <> n.credit_amount_rub OR o.debet_amount_rub <> n.debet_amount_rub
