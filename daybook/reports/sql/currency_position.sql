WITH positions AS (
    SELECT on_date, currency_rk,
           coalesce(sum(balance_out) FILTER (side = 'asset'), 0) AS assets,
           coalesce(sum(balance_out) FILTER (side = 'liability'), 0) AS liabilities,
           assets - liabilities AS net_position
    FROM $month_balances WHERE balance_out IS NOT NULL AND currency_rk IS NOT NULL
    GROUP BY on_date, currency_rk
)
SELECT p.*, (p.net_position * applied_course)::DECIMAL(38,8) AS position_rub,
       p.net_position - eve.net_position AS day_change
FROM positions p
JOIN $daily_rate_calendar USING (on_date, currency_rk)
LEFT JOIN positions eve ON eve.currency_rk = p.currency_rk AND eve.on_date + 1 = p.on_date
