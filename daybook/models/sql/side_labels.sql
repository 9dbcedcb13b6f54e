-- What the side classifier is given: every posted account with its label and its part of the split.
WITH sides AS (
    SELECT account_rk, CASE max(char_type) WHEN chr(1040) THEN true WHEN chr(1055) THEN false END AS is_asset
    FROM accounts
    WHERE data_actual_date <= DATE '2018-01-31' AND (data_actual_end_date < DATE '2018-01-31') IS NOT TRUE
    GROUP BY account_rk HAVING count(*) = 1
)
SELECT DISTINCT account_rk, is_asset,
       CASE WHEN is_asset IS NULL THEN 'unlabelled' WHEN account_rk % 5 = 0 THEN 'test' ELSE 'train' END AS data_split
FROM $all_legs LEFT JOIN sides USING (account_rk)
WHERE account_rk IS NOT NULL
