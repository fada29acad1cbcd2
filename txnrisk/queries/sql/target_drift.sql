-- uses: joined_history time_bins
SELECT time_bin, count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_rows,
       fraud_rows / row_count AS fraud_rate,
       count(*) FILTER (has_identity) AS identity_rows, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM joined_history JOIN time_bins USING (transaction_id)
GROUP BY time_bin
