-- uses: joined_feed time_split
WITH baseline AS (
    SELECT coalesce(product_cd, 'missing') AS product, is_fraud
    FROM txns JOIN time_split USING (transaction_id, is_fraud)
    WHERE split = 'train'
)
SELECT floor(transaction_dt / 86400)::BIGINT AS day_no, count(*) AS row_count, count(is_fraud) AS labelled_rows,
       avg(is_fraud) AS fraud_rate, avg(is_fraud) / (SELECT nullif(avg(is_fraud), 0) FROM baseline) AS rate_ratio,
       avg(transaction_amt) AS mean_amount,
       count(*) FILTER (coalesce(product_cd, 'missing') NOT IN (SELECT product FROM baseline)) AS unseen_product_rows
FROM joined_feed
GROUP BY day_no
