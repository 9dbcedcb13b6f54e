-- Every account version on each day from 1 January to 9 February 2018 that its two dates hold.
-- chr(1040) and chr(1055) are the Cyrillic side codes А and П.
SELECT on_date, account_rk, currency_rk,
       CASE char_type WHEN chr(1040) THEN 1 WHEN chr(1055) THEN -1 END AS sign,
       CASE char_type WHEN chr(1040) THEN 'asset' WHEN chr(1055) THEN 'liability' ELSE 'unknown' END AS side,
       count(*) OVER (PARTITION BY on_date, account_rk) AS row_count
FROM (SELECT DATE '2018-01-01' + range::INTEGER AS on_date FROM range(40))
JOIN accounts ON data_actual_date <= on_date AND on_date <= data_actual_end_date
