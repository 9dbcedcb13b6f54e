SELECT currency_rk, reduced_course,
       (SELECT count(*) FROM $filter_valid_open_ended a WHERE a.currency_rk = q.currency_rk) AS account_versions
FROM $quotes q
WHERE rate_date <= DATE '2018-01-16'
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency_rk)
