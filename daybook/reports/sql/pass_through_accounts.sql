WITH active AS (
    SELECT *, least(credit_amount, debet_amount) AS smaller,
           smaller > 0 AND smaller * 20 >= greatest(credit_amount, debet_amount) * 19 AS transit
    FROM $account_day_totals WHERE credit_amount <> 0 OR debet_amount <> 0
)
SELECT account_rk, count(*) AS active_days, count(*) FILTER (transit) AS transit_days,
       sum(smaller) FILTER (transit) AS transit_amount,
       min(on_date) FILTER (transit) AS first_date, max(on_date) FILTER (transit) AS last_date
FROM active GROUP BY account_rk
HAVING transit_days >= 3 AND 2 * transit_days >= active_days
