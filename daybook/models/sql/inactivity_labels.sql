-- What the inactivity model is given: January's accounts with their label and their part of the split.
SELECT account_rk, count(*) FILTER (oper_date BETWEEN DATE '2018-02-01' AND DATE '2018-02-07') = 0 AS went_idle,
       if(account_rk % 5 = 0, 'test', 'train') AS data_split
FROM $all_legs
WHERE account_rk IS NOT NULL
GROUP BY account_rk HAVING bool_or(oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31')
