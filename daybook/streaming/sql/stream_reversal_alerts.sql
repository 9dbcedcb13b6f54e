SELECT o.credit_account_rk, o.debet_account_rk, o.credit_amount, o.debet_amount,
       o.loaded_at AS original_loaded_at, r.loaded_at AS reversal_loaded_at
FROM postings o
JOIN postings r
  ON r.credit_account_rk = o.credit_account_rk AND r.debet_account_rk = o.debet_account_rk
 AND r.credit_amount = -o.credit_amount AND r.debet_amount = -o.debet_amount
WHERE o.credit_amount > 0 AND o.debet_amount > 0 AND r.loaded_at BETWEEN o.loaded_at AND o.loaded_at + INTERVAL 72 HOUR
