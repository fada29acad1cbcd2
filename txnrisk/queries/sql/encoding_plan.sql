-- uses: fit_vocabulary
SELECT feature, count(*) AS category_count,
       if(category_count <= 10, 'one_hot', 'ordinal') AS tree_encoding,
       if(category_count <= 10, category_count, 1)::INTEGER AS tree_columns,
       least(32, greatest(2, category_count // 2))::INTEGER AS embedding_width
FROM fit_vocabulary
GROUP BY feature
