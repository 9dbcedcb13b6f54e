SELECT side, account_rk, count(*) AS estimated_postings,
       (sum(count(*)) OVER (PARTITION BY side))::BIGINT AS side_postings
FROM $all_legs WHERE account_rk IS NOT NULL
GROUP BY side, account_rk
QUALIFY estimated_postings >= side_postings * 0.0015::DOUBLE
