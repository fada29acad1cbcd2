-- Each model's ranking quality and confusion counts on the test split.
-- uses: labelled_scores
SELECT model_name, count(*) AS row_count,
       avg(clear_share_beaten) FILTER (is_fraud = 1) AS auc,
       if(auc IS NULL, NULL, avg(precision_so_far) FILTER (is_fraud = 1)) AS average_precision,
       count(*) FILTER (score > 0.5 AND is_fraud = 1) AS tp, count(*) FILTER (score > 0.5 AND is_fraud = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND is_fraud = 1) AS fn, count(*) FILTER (score <= 0.5 AND is_fraud = 0) AS tn
FROM (
    SELECT *, avg(is_fraud) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_so_far,
           (sum(1 - is_fraud) OVER (PARTITION BY model_name ORDER BY score)
            - sum(1 - is_fraud) OVER (PARTITION BY model_name, score) / 2)
           / nullif(sum(1 - is_fraud) OVER (PARTITION BY model_name), 0) AS clear_share_beaten
    FROM labelled_scores
    WHERE split = 'test'
)
GROUP BY model_name
