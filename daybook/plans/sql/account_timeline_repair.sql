WITH usable AS (
    SELECT account_rk, currency_rk, char_type, data_actual_date AS first_day,
           coalesce(data_actual_end_date, DATE '9999-12-31') AS last_day
    FROM accounts WHERE account_rk IS NOT NULL AND first_day <= last_day
), turns AS (
    SELECT account_rk, first_day AS turn FROM usable UNION SELECT account_rk, last_day + 1 FROM usable
), pieces AS (
    SELECT *, lead(turn) OVER (PARTITION BY account_rk ORDER BY turn) - 1 AS until FROM turns
), winners AS (
    SELECT p.*, currency_rk, char_type
    FROM pieces p JOIN usable u ON u.account_rk = p.account_rk AND turn BETWEEN first_day AND last_day
    QUALIFY row_number() OVER (
        PARTITION BY p.account_rk, turn
        ORDER BY first_day DESC, last_day DESC, currency_rk DESC NULLS LAST, char_type DESC NULLS LAST
    ) = 1
), islands AS (
    SELECT *, (until - DATE '2000-01-01')
              - sum(until - turn + 1) OVER (PARTITION BY account_rk, currency_rk, char_type ORDER BY turn) AS island
    FROM winners
)
SELECT account_rk, currency_rk, char_type, min(turn) AS data_actual_date, max(until) AS data_actual_end_date
FROM islands GROUP BY account_rk, currency_rk, char_type, island
