-- uses: keyed_rows
SELECT transaction_id, card_id, transaction_dt, is_fraud,
       count(*) FILTER (is_fraud = 1) OVER (PARTITION BY card_id) AS card_fraud_rows,
       count(*) FILTER (is_fraud = 0) OVER (PARTITION BY card_id) AS card_clear_rows
FROM keyed_rows
WHERE NOT is_new
QUALIFY card_fraud_rows > 0 AND card_clear_rows > 0
