-- uses: joined_feed parsed_scores
SELECT model_name, floor(transaction_dt / 86400)::BIGINT AS day_no,
       count(*) FILTER (score > 0.5 AND is_fraud = 1) AS tp, count(*) FILTER (score > 0.5 AND is_fraud = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND is_fraud = 1) AS fn, count(*) FILTER (score <= 0.5 AND is_fraud = 0) AS tn,
       count(*) FILTER (score IS NULL OR is_fraud IS NULL) AS skipped_rows
FROM parsed_scores JOIN joined_feed USING (transaction_id)
GROUP BY model_name, day_no
