-- uses: test_outcomes
SELECT model_name, row_count, auc, average_precision,
       tp / greatest(tp + fp, 1) AS precision_fraud, tp / greatest(tp + fn, 1) AS recall_fraud,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_fraud,
       (f1_fraud + 2 * tn / greatest(2 * tn + fp + fn, 1)) / 2 AS f1_macro, tp, fp, fn, tn
FROM test_outcomes
