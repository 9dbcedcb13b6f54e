SELECT * FROM $all_turnover
