-- uses: calibrate_scores joined_feed
SELECT transaction_id, row_number() OVER (ORDER BY transaction_dt, transaction_id)::INTEGER AS queue_no,
       strftime(TIMESTAMP '2024-03-15 08:00:00' + to_seconds(since), '%Y-%m-%d %H:%M') AS shown_time,
       coalesce(format('$ {:,.2f}', transaction_amt), '') AS shown_amount,
       if(is_fraud = 1, 'fraud', 'clear') AS shown_label, tree_score, calibrated_score, score_gap, agreement
FROM (
    SELECT *, transaction_dt - min(transaction_dt) OVER () AS since
    FROM calibrate_scores JOIN joined_feed USING (transaction_id)
    ORDER BY abs(graph_score - 0.5) DESC NULLS LAST, transaction_id
    LIMIT 20
)
