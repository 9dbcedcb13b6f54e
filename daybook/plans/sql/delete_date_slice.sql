SELECT table_name, on_date,
       CASE WHEN on_date = DATE '2018-01-16' THEN 0 ELSE row_count END AS row_count,
       CASE WHEN on_date = DATE '2018-01-16' THEN 0 ELSE total_rub END AS total_rub
FROM $daily_control_totals
