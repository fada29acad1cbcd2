-- uses: time_split
SELECT split, count(*) AS row_count, count(*) FILTER (txns.is_fraud = 1) AS fraud_rows,
       min(transaction_id) AS min_id, max(transaction_id) AS max_id,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM txns JOIN time_split USING (transaction_id)
GROUP BY split
