-- uses: attach_scores
SELECT transaction_id, tree_score, graph_score,
       CASE WHEN graph_score IS NOT NULL AND tree_spread > 0 AND graph_spread > 0
            THEN least(1, greatest(0, (graph_score - graph_mean) / graph_spread * tree_spread + tree_mean))
            ELSE graph_score END AS calibrated_score,
       abs(calibrated_score - tree_score) AS score_gap,
       CASE WHEN score_gap IS NULL THEN 'unknown'
            WHEN calibrated_score > 0.5 THEN if(tree_score > 0.5, 'both_fraud', 'graph_only')
            ELSE if(tree_score > 0.5, 'tree_only', 'both_clear') END AS agreement
FROM (
    SELECT *, avg(tree_score) OVER () AS tree_mean, stddev_samp(tree_score) OVER () AS tree_spread,
           avg(graph_score) OVER () AS graph_mean, stddev_samp(graph_score) OVER () AS graph_spread
    FROM attach_scores
)
