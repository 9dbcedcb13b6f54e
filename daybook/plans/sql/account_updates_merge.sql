WITH winners AS (
    SELECT * EXCLUDE (update_id) FROM $stream_account_upsert
), versions AS (
    SELECT *, 'stored' AS origin FROM accounts ANTI JOIN winners USING (account_rk, data_actual_date)
    UNION ALL BY NAME
    SELECT *, 'update' AS origin FROM winners
), cuts AS (
    SELECT *, (
        SELECT min(w.data_actual_date) FROM winners w
        WHERE w.account_rk = v.account_rk AND w.data_actual_date > v.data_actual_date
          AND w.data_actual_date <= coalesce(v.data_actual_end_date, DATE '9999-12-31')
    ) AS cut
    FROM versions v
)
SELECT account_rk, currency_rk, char_type, data_actual_date,
       coalesce(cut - 1, data_actual_end_date) AS data_actual_end_date, origin, cut IS NOT NULL AS shortened
FROM cuts
