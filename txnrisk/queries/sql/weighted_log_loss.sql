-- uses: labelled_scores class_balance
SELECT model_name, split, count(*) AS row_count, sum(class_weight * loss) / sum(class_weight) AS weighted_loss,
       avg(loss) AS plain_loss
FROM (SELECT *, -ln(least(1, greatest(1e-15, if(is_fraud = 1, score, 1 - score)))) AS loss FROM labelled_scores)
JOIN class_balance USING (is_fraud)
GROUP BY model_name, split
