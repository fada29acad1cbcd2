-- uses: test_outcomes
WITH classes AS (
    SELECT model_name, entry, hits / greatest(predicted, 1) AS precision_value,
           hits / greatest(support, 1) AS recall_value,
           2 * hits / greatest(predicted + support, 1) AS f1_value, support, (tp + tn) / row_count AS accuracy
    FROM (
        SELECT *, unnest(['clear', 'fraud']) AS entry, unnest([tn, tp]) AS hits,
               unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
        FROM test_outcomes
    )
)
SELECT * FROM classes
UNION ALL
SELECT model_name, average, sum(weight * precision_value) / sum(weight), sum(weight * recall_value) / sum(weight),
       sum(weight * f1_value) / sum(weight), sum(support)::BIGINT, accuracy
FROM (SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, support]) AS weight FROM classes)
GROUP BY model_name, average, accuracy
