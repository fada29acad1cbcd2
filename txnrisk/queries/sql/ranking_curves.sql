-- uses: labelled_scores
SELECT DISTINCT model_name, dense_rank() OVER down_to AS point_no, score AS cutoff,
       sum(is_fraud) OVER down_to::BIGINT AS tp, sum(1 - is_fraud) OVER down_to::BIGINT AS fp,
       tp / (tp + fp) AS precision_value,
       tp / nullif(sum(is_fraud) OVER model, 0) AS recall_value,
       fp / nullif(sum(1 - is_fraud) OVER model, 0) AS false_positive_rate
FROM labelled_scores
WHERE split = 'test'
WINDOW model AS (PARTITION BY model_name), down_to AS (PARTITION BY model_name ORDER BY score DESC)
