-- uses: joined_feed parsed_scores
SELECT transaction_id, is_fraud, transaction_dt, device_type, tree.score AS tree_score, graph.score AS graph_score
FROM joined_feed
LEFT JOIN (SELECT * FROM parsed_scores WHERE model_name = 'tree') AS tree USING (transaction_id)
LEFT JOIN (SELECT * FROM parsed_scores WHERE model_name = 'graph') AS graph USING (transaction_id)
