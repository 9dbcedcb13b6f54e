SELECT DATE '2018-01-01' + range::INTEGER AS on_date FROM range(31)
