SELECT *, data_actual_end_date IS NOT NULL AS gets_balance,
       EXISTS (FROM $all_legs l WHERE l.account_rk = a.account_rk AND oper_date = DATE '2018-01-16') AS posted
FROM $filter_valid_open_ended a
