WITH gross AS $gross_turnover
SELECT g.*, count(*) AS history_days, sum(h.gross_rub) AS history_rub,
       (g.gross_rub * history_days)::DOUBLE / history_rub::DOUBLE AS spike_ratio
FROM gross g JOIN gross h ON h.account_rk = g.account_rk AND g.on_date - h.on_date BETWEEN 1 AND 14
GROUP BY g.on_date, g.account_rk, g.gross_rub
HAVING history_days >= 5 AND history_rub > 0 AND g.gross_rub * history_days > 10 * history_rub
