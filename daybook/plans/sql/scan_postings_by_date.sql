SELECT * FROM postings WHERE oper_date = DATE '2018-01-16'
