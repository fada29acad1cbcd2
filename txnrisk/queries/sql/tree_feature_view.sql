-- uses: category_cells fit_vocabulary encoding_plan
WITH layout AS (
    SELECT feature, tree_encoding = 'one_hot' AS one_hot,
           87 + sum(tree_columns) OVER (ORDER BY tree_encoding = 'one_hot', feature_no) - tree_columns AS first_no
    FROM encoding_plan JOIN (SELECT DISTINCT feature, feature_no FROM category_cells) USING (feature)
)
SELECT transaction_id,
       if(one_hot, feature || '_' || category, feature) AS column_name,
       (first_no + if(one_hot, code, 0))::INTEGER AS column_no,
       if(one_hot, 1, coalesce(code, -1)) AS encoded_value
FROM (SELECT * REPLACE (coalesce(category, 'missing') AS category) FROM category_cells WHERE split <> 'new')
JOIN layout USING (feature)
LEFT JOIN fit_vocabulary USING (feature, category)
WHERE NOT one_hot OR code IS NOT NULL
