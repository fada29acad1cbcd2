-- uses: numeric_cells
SELECT feature, count(train) AS train_values, count(test) AS test_values,
       avg(train) AS train_mean, avg(test) AS test_mean,
       max(abs(train_share - test_share)) AS max_gap
FROM (
    SELECT *, count(train) OVER up_to / nullif(count(train) OVER whole, 0) AS train_share,
           count(test) OVER up_to / nullif(count(test) OVER whole, 0) AS test_share
    FROM (
        SELECT *, if(split = 'train', value, NULL) AS train, if(split = 'test', value, NULL) AS test FROM numeric_cells
    )
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
GROUP BY feature
