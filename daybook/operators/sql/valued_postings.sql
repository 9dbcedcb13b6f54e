-- Every posting with the currency and rouble value of each leg.
WITH day_rates AS $account_day_rates
SELECT p.*, c.currency_rk AS credit_currency_rk, d.currency_rk AS debet_currency_rk,
       (p.credit_amount * coalesce(c.course, 1)::DECIMAL(14,8))::DECIMAL(38,8) AS credit_rub,
       (p.debet_amount * coalesce(d.course, 1)::DECIMAL(14,8))::DECIMAL(38,8) AS debet_rub
FROM postings p
LEFT JOIN day_rates c ON c.on_date = p.oper_date AND c.account_rk = p.credit_account_rk
LEFT JOIN day_rates d ON d.on_date = p.oper_date AND d.account_rk = p.debet_account_rk
