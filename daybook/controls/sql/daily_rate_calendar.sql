WITH grid AS (
    SELECT currency_rk, DATE '2017-12-31' + unnest(range(32))::INTEGER AS on_date
    FROM (SELECT currency_rk FROM rates UNION SELECT currency_rk FROM accounts)
    WHERE currency_rk IS NOT NULL
), by_interval AS (
    SELECT g.*, count(r.currency_rk) AS interval_rows, max(r.reduced_course) AS interval_course
    FROM grid g
    LEFT JOIN rates r ON r.currency_rk = g.currency_rk AND data_actual_date <= on_date AND data_actual_end_date >= on_date
    GROUP BY ALL
)
SELECT g.currency_rk, on_date, rate_date, reduced_course AS latest_course,
       coalesce(reduced_course, 1)::DECIMAL(14,8) AS applied_course,
       applied_course::DOUBLE
           / nullif(lag(applied_course) OVER (PARTITION BY g.currency_rk ORDER BY on_date), 0)::DOUBLE AS day_ratio,
       interval_rows, interval_course
FROM by_interval g ASOF LEFT JOIN $quotes q ON q.currency_rk = g.currency_rk AND on_date >= rate_date
