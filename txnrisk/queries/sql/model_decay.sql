-- uses: labelled_scores
SELECT model_name, time_bin, count(*) AS row_count, avg(is_fraud) AS fraud_rate, avg(score) AS mean_score,
       avg(clear_share_beaten) FILTER (is_fraud = 1) AS auc,
       if(auc IS NULL, NULL, avg(precision_so_far) FILTER (is_fraud = 1)) AS average_precision
FROM (
    SELECT *, avg(is_fraud) OVER (PARTITION BY model_name, time_bin ORDER BY score DESC) AS precision_so_far,
           (sum(1 - is_fraud) OVER (PARTITION BY model_name, time_bin ORDER BY score)
            - sum(1 - is_fraud) OVER (PARTITION BY model_name, time_bin, score) / 2)
           / nullif(sum(1 - is_fraud) OVER (PARTITION BY model_name, time_bin), 0) AS clear_share_beaten
    FROM labelled_scores
)
GROUP BY model_name, time_bin
