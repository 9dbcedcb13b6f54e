SELECT on_date, on_date - 1 AS prev_date, count(oper_date) AS posting_count
FROM $month_days LEFT JOIN postings ON oper_date = on_date
GROUP BY on_date
