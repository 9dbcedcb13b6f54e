SELECT table_name, on_date, unnest(CASE WHEN on_date = DATE '2018-01-16' THEN [1, 2] ELSE [1] END) AS attempt,
       'completed' AS status, row_count AS rows_loaded, NULL::VARCHAR AS error_message
FROM $daily_control_totals
WHERE on_date >= DATE '2018-01-01'
