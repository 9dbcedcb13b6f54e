WITH grid AS (
    SELECT on_date, unnest(['credit', 'debet']) AS side FROM $month_days
), posted AS (
    SELECT g.*, count(oper_date) AS posting_count, coalesce(sum(amount), 0) AS posted_amount,
           coalesce(sum(amount) FILTER (account_rk IS NULL), 0) AS no_account_amount
    FROM grid g LEFT JOIN $all_legs l ON l.oper_date = g.on_date AND l.side = g.side
    GROUP BY ALL
), in_mart AS (
    SELECT on_date, side,
           coalesce(sum(if(side = 'credit', credit_amount, debet_amount)), 0) AS mart_amount,
           coalesce(sum(if(side = 'credit', credit_amount_rub, debet_amount_rub)), 0) AS mart_amount_rub
    FROM grid LEFT JOIN $turnover_backfill USING (on_date)
    GROUP BY on_date, side
)
SELECT *, posted_amount - no_account_amount - mart_amount AS difference FROM posted JOIN in_mart USING (on_date, side)
