WITH debits AS (
    SELECT debet_account_rk AS account_rk, loaded_at, debet_amount,
           loaded_at > lag(loaded_at) OVER (PARTITION BY debet_account_rk ORDER BY loaded_at) + INTERVAL 10 MINUTE AS paused
    FROM postings WHERE debet_account_rk IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY account_rk ORDER BY loaded_at) AS burst FROM debits
)
SELECT account_rk, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS posting_count,
       coalesce(sum(debet_amount), 0) AS debet_amount
FROM numbered GROUP BY account_rk, burst HAVING count(*) >= 5
