WITH placed AS (
    SELECT on_date, row_number() OVER (PARTITION BY on_date ORDER BY gross_rub DESC, account_rk) AS place,
           account_rk, gross_rub,
           gross_rub::DOUBLE / nullif(sum(gross_rub) OVER (PARTITION BY on_date), 0)::DOUBLE AS day_share
    FROM $gross_turnover
)
SELECT p.*, eve.place AS previous_place
FROM placed p LEFT JOIN placed eve ON eve.account_rk = p.account_rk AND eve.on_date + 1 = p.on_date
WHERE p.place <= 20
