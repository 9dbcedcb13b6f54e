-- Covers the failures on keys; the statement takes all amounts to be in range.
WITH grid AS (
    SELECT unnest(['turnover', 'balance']) AS load_name, DATE '2018-02-01' + range::INTEGER AS on_date FROM range(7)
), written AS (
    SELECT 'turnover' AS load_name, on_date, count(*) AS new_rows FROM $all_turnover GROUP BY on_date
    UNION ALL
    SELECT 'balance', on_date, count(*) FROM $balance_days GROUP BY on_date
), seeded AS (
    SELECT 'balance' AS load_name, on_date, count(*) AS old_rows FROM opening GROUP BY on_date
), failures AS (
    SELECT DISTINCT load_name, on_date, true AS failed FROM $check_mart_keys
)
SELECT 'dm_account_' || load_name || '_f' AS table_name, on_date,
       CASE WHEN failed THEN 'error' ELSE 'completed' END AS status,
       CASE WHEN failed THEN NULL ELSE coalesce(new_rows, 0) END AS rows_loaded,
       coalesce(failed, false) AS has_message,
       coalesce(CASE WHEN failed THEN old_rows ELSE new_rows END, 0) AS stored_rows
FROM grid
LEFT JOIN written USING (load_name, on_date)
LEFT JOIN seeded USING (load_name, on_date)
LEFT JOIN failures USING (load_name, on_date)
