SELECT transaction_id, time_rank,
       CASE WHEN time_rank >= n - n // 5 THEN 'test'
            WHEN time_rank >= n - n // 5 - n * 15 // 100 THEN 'val'
            ELSE 'train' END AS split,
       is_fraud
FROM (
    SELECT transaction_id, is_fraud, count(*) OVER () AS n,
           row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS time_rank
    FROM txns
)
