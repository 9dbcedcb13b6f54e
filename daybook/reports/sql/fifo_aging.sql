WITH nets AS (
    SELECT account_rk, on_date, debet_amount - credit_amount AS net,
           sign(sum(net) OVER (PARTITION BY account_rk)) AS direction
    FROM $account_day_totals WHERE on_date <= DATE '2018-01-31'
), lots AS (
    SELECT *, sum(greatest(net * direction, 0)) OVER (PARTITION BY account_rk ORDER BY on_date)
              + sum(least(net * direction, 0)) OVER (PARTITION BY account_rk) AS unused
    FROM nets
)
SELECT account_rk, on_date AS lot_date, if(direction > 0, 'debet', 'credit') AS open_side, abs(net) AS lot_amount,
       least(abs(net), unused) AS remaining_amount, (DATE '2018-01-31' - on_date)::INTEGER AS age_days
FROM lots WHERE net * direction > 0 AND unused > 0
