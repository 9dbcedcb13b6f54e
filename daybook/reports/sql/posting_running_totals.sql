WITH moved AS (
    SELECT *, coalesce(if(side = 'debet', amount, -amount), 0) AS movement
    FROM $all_legs WHERE oper_date IS NOT NULL AND account_rk IS NOT NULL
)
SELECT account_rk, oper_date, loaded_at, side, amount,
       sum(movement) OVER (PARTITION BY account_rk ORDER BY oper_date, loaded_at) AS running_net,
       sum(movement) OVER (PARTITION BY account_rk, oper_date ORDER BY loaded_at) AS day_net
FROM moved
