WITH islands AS (
    SELECT *, on_date - row_number() OVER (
        PARTITION BY account_rk, balance_out, balance_out_rub ORDER BY on_date
    )::INTEGER AS island
    FROM $balance_backfill
)
SELECT account_rk, min(on_date) AS valid_from, max(on_date) AS valid_to, balance_out, balance_out_rub
FROM islands GROUP BY account_rk, balance_out, balance_out_rub, island
