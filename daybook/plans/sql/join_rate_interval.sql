WITH holding AS (
    SELECT currency_rk, interval_rows, interval_course FROM $daily_rate_calendar WHERE on_date = DATE '2017-12-31'
)
SELECT opening.*, coalesce(interval_rows, 0) AS interval_rows, interval_course
FROM opening LEFT JOIN holding USING (currency_rk)
