-- One course per currency and start: the highest.
SELECT currency_rk, data_actual_date AS rate_date, max(reduced_course) AS reduced_course,
       max(coalesce(data_actual_end_date, DATE '9999-12-31')) AS quoted_until
FROM rates
WHERE currency_rk IS NOT NULL AND data_actual_date IS NOT NULL
GROUP BY currency_rk, data_actual_date
