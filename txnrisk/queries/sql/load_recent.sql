-- uses: joined_history
WITH arrived AS (
    SELECT * FROM joined_history ORDER BY transaction_id LIMIT 13000 + 10000
)
SELECT transaction_id, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS row_no,
       transaction_dt, is_fraud, has_identity, device_info
FROM (SELECT * FROM arrived ORDER BY transaction_dt DESC, transaction_id DESC LIMIT 10000)
