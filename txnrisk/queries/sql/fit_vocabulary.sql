-- uses: category_cells
SELECT feature, category,
       (row_number() OVER (
           PARTITION BY feature
           ORDER BY if(feature IN ('id_13', 'id_14'), try_cast(category AS DOUBLE), NULL) NULLS LAST, category
       ) - 1)::INTEGER AS code,
       count(*) AS train_rows
FROM (SELECT feature, coalesce(category, 'missing') AS category FROM category_cells WHERE split = 'train')
GROUP BY feature, category
