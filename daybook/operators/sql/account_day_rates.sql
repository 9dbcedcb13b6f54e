-- Per posted account and day: its versions, reading a missing end as open, its currency and the latest quote.
WITH versioned AS (
    SELECT t.on_date, t.account_rk, count(a.account_rk) AS versions,
           CASE WHEN count(a.account_rk) = 1 THEN max(a.currency_rk) END AS currency_rk
    FROM $account_day_totals t
    LEFT JOIN accounts a
      ON a.account_rk = t.account_rk AND a.data_actual_date <= t.on_date
     AND coalesce(a.data_actual_end_date, DATE '9999-12-31') >= t.on_date
    GROUP BY t.on_date, t.account_rk
)
SELECT v.*, q.rate_date, q.quoted_until, q.reduced_course, coalesce(q.reduced_course, 1)::DECIMAL(14,8) AS course
FROM versioned v
ASOF LEFT JOIN $quotes q ON q.currency_rk = v.currency_rk AND v.on_date >= q.rate_date
