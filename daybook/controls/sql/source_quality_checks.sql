WITH known AS (
    SELECT account_rk FROM accounts WHERE account_rk IS NOT NULL
), counts AS (
    SELECT 'postings' AS source_name, count(*) AS total_rows,
           count(*) - count(COLUMNS(*)) AS 'null_\0',
           count(*) - count(DISTINCT postings) AS repeated_row,
           count(*) FILTER (credit_account_rk = debet_account_rk) AS self_posting,
           count(*) FILTER (least(credit_amount, debet_amount) < 0) AS negative_amount,
           count(*) FILTER (
               (credit_account_rk IS NOT NULL AND credit_account_rk NOT IN (FROM known))
               OR (debet_account_rk IS NOT NULL AND debet_account_rk NOT IN (FROM known))
           ) AS unknown_account
    FROM postings
    UNION ALL BY NAME
    SELECT 'accounts' AS source_name, count(*) AS total_rows,
           count(*) - count(COLUMNS(*)) AS 'null_\0',
           count(*) - count(DISTINCT accounts) AS repeated_row,
           count(*) FILTER (data_actual_end_date < data_actual_date) AS end_before_start,
           count(*) FILTER (char_type NOT IN (chr(1040), chr(1055))) AS unknown_side
    FROM accounts
    UNION ALL BY NAME
    SELECT 'rates' AS source_name, count(*) AS total_rows,
           count(*) - count(COLUMNS(*)) AS 'null_\0',
           count(*) - count(DISTINCT rates) AS repeated_row,
           count(*) FILTER (data_actual_end_date < data_actual_date) AS end_before_start,
           count(*) FILTER (reduced_course <= 0) AS course_not_positive
    FROM rates
    UNION ALL BY NAME
    SELECT 'opening' AS source_name, count(*) AS total_rows,
           count(*) - count(COLUMNS(*)) AS 'null_\0',
           count(*) - count(DISTINCT opening) AS repeated_row,
           count(*) FILTER (account_rk IS NOT NULL AND account_rk NOT IN (FROM known)) AS unknown_account
    FROM opening
)
SELECT source_name, rule_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source_name, total_rows)) INTO NAME rule_name VALUE failed_rows)
