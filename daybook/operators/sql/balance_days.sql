-- The account-days that get a balance.
SELECT * EXCLUDE (row_count) FROM $version_days WHERE row_count = 1 AND account_rk IS NOT NULL
