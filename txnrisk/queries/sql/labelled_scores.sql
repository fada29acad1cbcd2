-- uses: time_split time_bins
SELECT model_name, score, is_fraud, split, time_bin
FROM (SELECT DISTINCT * FROM eval_scores WHERE isfinite(score))
JOIN time_split USING (transaction_id)
JOIN time_bins USING (transaction_id)
