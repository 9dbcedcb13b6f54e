WITH history AS (
    SELECT account_rk, data_actual_date AS first_day, coalesce(data_actual_end_date, DATE '9999-12-31') AS last_day,
           coalesce(first_day <= last_day, false) AS usable, data_actual_end_date IS NULL AS is_open
    FROM accounts WHERE account_rk IS NOT NULL
), turns AS (
    SELECT DISTINCT account_rk, unnest([first_day, last_day + 1]) AS turn FROM history WHERE usable
), pieces AS (
    SELECT *, lead(turn) OVER (PARTITION BY account_rk ORDER BY turn) - turn AS days, (
        SELECT count(*) FROM history h
        WHERE h.account_rk = t.account_rk AND usable AND turn BETWEEN first_day AND last_day
    ) AS cover
    FROM turns t
), coverage AS (
    SELECT account_rk, sum(days) FILTER (cover > 1) AS overlapping, sum(days) FILTER (cover = 0) AS uncovered,
           min(turn) FILTER (cover > 1) AS first_overlap, min(turn) FILTER (cover = 0) AS first_gap
    FROM pieces WHERE days IS NOT NULL GROUP BY account_rk
), counts AS (
    SELECT account_rk, count(*) AS versions, count(*) FILTER (NOT usable) AS unusable_versions,
           count(*) FILTER (usable AND is_open) AS open_versions
    FROM history GROUP BY account_rk
)
SELECT counts.*, coalesce(overlapping, 0)::BIGINT AS overlap_days, coalesce(uncovered, 0)::BIGINT AS gap_days,
       first_overlap, first_gap
FROM counts LEFT JOIN coverage USING (account_rk)
WHERE unusable_versions + open_versions + overlap_days + gap_days > 0
