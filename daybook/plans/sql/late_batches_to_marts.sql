-- Three fresh loads of the month: at the close (state 0), with the first batch (1) and with both (4).
WITH at_close AS MATERIALIZED (
    SELECT * FROM postings WHERE loaded_at < TIMESTAMP '2018-02-01'
), with_first AS MATERIALIZED (
    SELECT * FROM postings WHERE loaded_at < TIMESTAMP '2018-02-02'
), states AS MATERIALIZED (
    SELECT 0 AS state, * FROM (WITH postings AS (FROM at_close) SELECT * FROM $month_load)
    UNION ALL
    SELECT 1, * FROM (WITH postings AS (FROM with_first) SELECT * FROM $month_load)
    UNION ALL
    SELECT 4, * FROM $month_load
), mart_rows AS (
    SELECT state, 'dm_account_turnover_f' AS table_name, on_date, account_rk, credit_amount_rub + debet_amount_rub AS rub,
           [credit_amount, credit_amount_rub, debet_amount, debet_amount_rub]::VARCHAR AS amounts
    FROM states WHERE in_turnover
    UNION ALL
    SELECT state, 'dm_account_balance_f', on_date, account_rk, balance_out_rub, [balance_out, balance_out_rub]::VARCHAR
    FROM states WHERE in_balance
), offers (offer_no, outcome, old_state, new_state) AS (
    SELECT 1, 'merged', 0, 1
    UNION ALL
    SELECT 2, 'skipped', 1, 1
    UNION ALL
    SELECT 3, if(count(*) = 0, 'skipped', 'refused'), 1, 1 FROM postings WHERE loaded_at >= TIMESTAMP '2018-02-01'
    UNION ALL
    SELECT 4, 'merged', 1, 4
), compared AS (
    SELECT offer_no, table_name, on_date, bool_or(state = new_state) AS is_stored, sum(rub) FILTER (state = new_state) AS rub,
           min(amounts) FILTER (state = old_state) IS DISTINCT FROM min(amounts) FILTER (state = new_state) AS changed
    FROM mart_rows JOIN offers ON state IN (old_state, new_state)
    GROUP BY offer_no, table_name, on_date, account_rk
), days AS (
    SELECT offer_no, unnest(['dm_account_turnover_f', 'dm_account_balance_f']) AS table_name, on_date, outcome
    FROM offers, $month_days
)
SELECT offer_no, table_name, on_date, outcome, count(*) FILTER (changed) AS changed_rows,
       count(*) FILTER (is_stored) AS row_count, coalesce(sum(rub), 0)::DECIMAL(38,8) AS total_rub,
       changed_rows > 0 AS logged
FROM days LEFT JOIN compared USING (offer_no, table_name, on_date)
GROUP BY offer_no, table_name, on_date, outcome
