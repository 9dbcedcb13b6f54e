WITH unmarked AS (
    SELECT file_name, line_no, CASE WHEN starts_with(line_text, chr(65279)) THEN line_text[2:] ELSE line_text END AS body
    FROM posting_lines
), fields AS (
    SELECT file_name, line_no,
           [regexp_replace(part, '\A +| +\z', '', 'g')
            FOR part IN string_split(regexp_replace(body, '\r\z', ''), ';')] AS f
    FROM unmarked
), dated AS (
    SELECT *, try_cast(CASE
        WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') THEN f[1]
        WHEN regexp_full_match(f[1], '\d\d\.\d\d\.\d{4}') THEN f[1][7:10] || '-' || f[1][4:5] || '-' || f[1][1:2]
    END AS DATE) AS day
    FROM fields
), judged AS (
    SELECT *, CASE
        WHEN f IS NULL OR f = [''] THEN 'blank'
        WHEN translate(f[1], 'OPERDAT', 'operdat') = 'oper_date' THEN 'header'
        WHEN len(f) <> 5 THEN 'field_count'
        WHEN f[1] <> '' AND (day IS NULL OR day < DATE '0001-01-01') THEN 'bad_date'
        WHEN NOT regexp_full_match(f[2] || ';' || f[3], '\d{0,18};\d{0,18}') THEN 'bad_account'
        WHEN NOT regexp_full_match(f[4] || ';' || f[5] || ';', '((-?\d{1,15}([.,]\d{1,8})?)?;){2}') THEN 'bad_amount'
        ELSE 'ok'
    END AS status
    FROM dated
), typed AS (
    SELECT file_name, line_no, day AS oper_date,
           try_cast(f[2] AS BIGINT) AS credit_account_rk, try_cast(f[3] AS BIGINT) AS debet_account_rk,
           try_cast(replace(f[4], ',', '.') AS DECIMAL(23,8)) AS credit_amount,
           try_cast(replace(f[5], ',', '.') AS DECIMAL(23,8)) AS debet_amount
    FROM judged WHERE status = 'ok'
)
SELECT file_name, line_no, status, typed.* EXCLUDE (file_name, line_no)
FROM judged LEFT JOIN typed USING (file_name, line_no)
