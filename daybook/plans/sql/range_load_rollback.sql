-- If the reload is published, the days from 25 January on have seen all postings, and the earlier ones have not.
WITH outcome AS (
    SELECT count(*) = 0 AS published FROM $check_mart_keys WHERE load_name <> 'seed' AND on_date >= DATE '2018-01-25'
), known AS (
    SELECT * FROM postings
    WHERE loaded_at < TIMESTAMP '2018-02-01' OR (oper_date >= DATE '2018-01-25' AND (FROM outcome))
), marts AS (
    WITH postings AS (FROM known)
    SELECT * FROM $range_load_quarantined WHERE (FROM outcome)
    UNION ALL
    SELECT * FROM $month_load WHERE NOT (FROM outcome)
)
SELECT 'dm_account_turnover_f' AS table_name, on_date, count(*) AS row_count,
       sum(credit_amount_rub + debet_amount_rub) AS total_rub, (FROM outcome) AS published
FROM marts WHERE in_turnover GROUP BY on_date
UNION ALL
SELECT 'dm_account_balance_f', on_date, count(*), coalesce(sum(balance_out_rub), 0), (FROM outcome)
FROM marts WHERE in_balance GROUP BY on_date
