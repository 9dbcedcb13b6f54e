SELECT oper_date, count(*) // 2 AS posting_count,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_total,
       coalesce(sum(amount) FILTER (side = 'debet'), 0) AS debet_total,
       count(DISTINCT account_rk) AS posted_accounts, max(loaded_at) AS last_loaded_at
FROM $all_legs GROUP BY oper_date
