SELECT least(debet_account_rk, credit_account_rk) AS low_account_rk,
       greatest(debet_account_rk, credit_account_rk) AS high_account_rk,
       count(*) AS posting_count, max(oper_date) AS last_date,
       coalesce(sum(debet_rub) FILTER (debet_account_rk < credit_account_rk), 0) AS low_to_high_rub,
       coalesce(sum(debet_rub) FILTER (debet_account_rk > credit_account_rk), 0) AS high_to_low_rub,
       low_to_high_rub - high_to_low_rub AS net_rub
FROM $valued_postings
WHERE debet_account_rk <> credit_account_rk AND oper_date IN $month_days
GROUP BY low_account_rk, high_account_rk
