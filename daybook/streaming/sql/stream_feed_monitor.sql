WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, loaded_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM postings
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS posting_count,
       count(*) FILTER (oper_date < loaded_at::DATE) AS backdated_count,
       count(*) FILTER (
           oper_date IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL
           OR credit_amount IS NULL OR debet_amount IS NULL
       ) AS incomplete_count,
       coalesce(sum(debet_amount), 0) AS debet_total
FROM windowed GROUP BY window_start
