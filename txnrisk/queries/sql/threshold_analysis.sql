-- uses: calibrate_scores joined_feed
WITH scores AS (
    SELECT is_fraud, unnest(['tree', 'graph']) AS model_name, unnest([tree_score, calibrated_score]) AS score
    FROM calibrate_scores JOIN joined_feed USING (transaction_id)
), verdicts AS (
    SELECT *, score > threshold_pct / 100 AS flagged FROM (SELECT *, unnest(range(1, 100)) AS threshold_pct FROM scores)
)
SELECT model_name, threshold_pct::INTEGER AS threshold_pct,
       count(*) FILTER (flagged AND is_fraud = 1) AS tp, count(*) FILTER (flagged AND is_fraud = 0) AS fp,
       count(*) FILTER (NOT flagged AND is_fraud = 1) AS fn, count(*) FILTER (NOT flagged AND is_fraud = 0) AS tn
FROM verdicts
GROUP BY model_name, threshold_pct
