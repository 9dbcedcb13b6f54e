-- January's balances with the side and currency of their account version.
SELECT * FROM $carried_balances WHERE on_date <= DATE '2018-01-31'
