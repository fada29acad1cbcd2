-- uses: entity_links
SELECT entity_type, entity_key, count(*) AS degree, count(*) FILTER (is_fraud = 1) AS fraud_rows,
       count(*) FILTER (is_fraud = 0) AS clear_rows, coalesce(sum(transaction_amt), 0) AS total_amount,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM entity_links
WHERE is_new
GROUP BY entity_type, entity_key
