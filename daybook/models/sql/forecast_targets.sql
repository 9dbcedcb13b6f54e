-- What a forecast is measured against: the actual debits of each day and those of a week before.
WITH totals AS $account_day_totals,
grid AS (
    SELECT account_rk, DATE '2018-02-01' + unnest(range(7))::INTEGER AS on_date
    FROM (SELECT DISTINCT debet_account_rk AS account_rk FROM postings WHERE oper_date IN $month_days)
    WHERE account_rk IS NOT NULL
)
SELECT g.*, greatest(actual.debet_amount, 0) AS actual_amount, greatest(earlier.debet_amount, 0) AS baseline_amount
FROM grid g
LEFT JOIN totals actual ON actual.account_rk = g.account_rk AND actual.on_date = g.on_date
LEFT JOIN totals earlier ON earlier.account_rk = g.account_rk AND earlier.on_date = g.on_date - 7
