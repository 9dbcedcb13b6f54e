SELECT on_date, account_rk,
       CASE WHEN o.on_date IS NULL THEN 'insert' WHEN n.on_date IS NULL THEN 'delete' ELSE 'update' END AS action,
       n.credit_amount, n.credit_amount_rub, n.debet_amount, n.debet_amount_rub
FROM $timely_turnover o FULL JOIN $turnover_backfill n USING (on_date, account_rk)
WHERE o IS DISTINCT FROM n
