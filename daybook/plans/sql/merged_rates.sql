WITH winners AS (
    SELECT currency_rk, reduced_course, data_actual_date, data_actual_end_date
    FROM rate_updates
    WHERE currency_rk IS NOT NULL AND data_actual_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency_rk, data_actual_date ORDER BY update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM rates ANTI JOIN winners USING (currency_rk, data_actual_date)
