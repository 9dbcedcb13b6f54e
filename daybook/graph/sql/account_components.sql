-- Every account takes over the smallest label among its neighbours until none changes.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT debet_account_rk AS one, credit_account_rk AS other FROM postings
    UNION
    SELECT credit_account_rk, debet_account_rk FROM postings
), labelled(account_rk, component_rk) USING KEY (account_rk) AS (
    SELECT DISTINCT one, one FROM links WHERE one IS NOT NULL
    UNION ALL
    SELECT neighbour.account_rk, min(changed.component_rk)
    FROM labelled changed
    JOIN links ON one = changed.account_rk
    JOIN recurring.labelled neighbour ON neighbour.account_rk = other
    WHERE changed.component_rk < neighbour.component_rk
    GROUP BY neighbour.account_rk
)
SELECT *, count(*) OVER (PARTITION BY component_rk) AS component_size FROM labelled
