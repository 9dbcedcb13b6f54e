SELECT on_date, count(account_rk) AS rows_loaded
FROM $month_days LEFT JOIN $all_turnover USING (on_date) GROUP BY on_date
