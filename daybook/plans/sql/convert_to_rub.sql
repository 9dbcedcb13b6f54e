SELECT *, (credit_amount * reduced_course)::DECIMAL(38,8) AS credit_amount_rub,
       (debet_amount * reduced_course)::DECIMAL(38,8) AS debet_amount_rub
FROM $null_defaults
