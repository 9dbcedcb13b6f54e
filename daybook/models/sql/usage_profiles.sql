-- The four measures by which accounts are segmented.
SELECT account_rk, count(*) FILTER (side = 'credit') AS credit_count, count(*) FILTER (side = 'debet') AS debet_count,
       count(DISTINCT oper_date) AS active_days, coalesce(avg(abs(amount)), 0) AS mean_amount
FROM $all_legs WHERE account_rk IS NOT NULL GROUP BY account_rk
