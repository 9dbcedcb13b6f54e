-- Two fresh loads, of the sources at the close and of the merged sources, compared key by key.
WITH known AS MATERIALIZED (
    SELECT * FROM postings WHERE loaded_at < TIMESTAMP '2018-02-01'
), delivered AS MATERIALIZED (
    SELECT * FROM postings
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, line_no, status) FROM $posting_lines_ingest WHERE status = 'ok'
), history AS MATERIALIZED $account_updates_merge, corrected AS MATERIALIZED $merged_rates, closed AS (
    WITH postings AS (FROM known) SELECT * FROM $month_load
), extended AS (
    WITH postings AS (FROM delivered), accounts AS (FROM history), rates AS (FROM corrected), t AS (
        SELECT * FROM $all_turnover WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-09'
    ), b AS (
        SELECT on_date, account_rk, balance_out, balance_out_rub FROM $carried_balances
        UNION ALL
        SELECT * FROM $opening_balance_seed WHERE on_date NOT BETWEEN DATE '2018-01-01' AND DATE '2018-02-09'
    )
    SELECT *, t.on_date IS NOT NULL AS in_turnover, b.on_date IS NOT NULL AS in_balance
    FROM t FULL JOIN b USING (on_date, account_rk)
)
SELECT on_date, account_rk,
       CASE WHEN o.on_date IS NULL THEN 'insert'
            WHEN n.on_date IS NULL THEN 'delete'
            WHEN (o.in_turnover, o.in_balance, o.credit_amount, o.credit_amount_rub, o.debet_amount, o.debet_amount_rub,
                  o.balance_out, o.balance_out_rub) IS DISTINCT FROM
                 (n.in_turnover, n.in_balance, n.credit_amount, n.credit_amount_rub, n.debet_amount, n.debet_amount_rub,
                  n.balance_out, n.balance_out_rub) THEN 'update'
            ELSE 'keep' END AS action,
       coalesce(n.in_turnover, false) AS in_turnover, coalesce(n.in_balance, false) AS in_balance,
       n.credit_amount, n.credit_amount_rub, n.debet_amount, n.debet_amount_rub, n.balance_out, n.balance_out_rub
FROM closed o FULL JOIN extended n USING (on_date, account_rk)
