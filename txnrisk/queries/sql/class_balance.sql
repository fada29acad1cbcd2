-- uses: time_split
SELECT is_fraud, row_count, 100 * row_count / sum(row_count) OVER () AS row_pct, train_rows,
       if(count(*) FILTER (train_rows > 0) OVER () = 2, sum(train_rows) OVER () / (2 * train_rows), 1) AS class_weight
FROM (
    SELECT is_fraud, count(*) AS row_count, count(*) FILTER (split = 'train') AS train_rows
    FROM time_split
    GROUP BY is_fraud
)
