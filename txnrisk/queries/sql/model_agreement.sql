-- uses: calibrate_scores joined_feed
SELECT agreement, count(transaction_id) AS row_count, count(is_fraud) AS labelled_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_rows,
       coalesce(sum(transaction_amt) FILTER (is_fraud = 1), 0) AS fraud_amount, avg(score_gap) AS mean_gap
FROM (SELECT unnest(['unknown', 'both_fraud', 'graph_only', 'tree_only', 'both_clear']) AS agreement)
LEFT JOIN calibrate_scores USING (agreement)
LEFT JOIN joined_feed USING (transaction_id)
GROUP BY agreement
