-- uses: category_cells fit_vocabulary
SELECT split AS period, feature, category, count(*) AS row_count, min(transaction_dt) AS first_dt
FROM (SELECT * REPLACE (coalesce(category, 'missing') AS category) FROM category_cells)
ANTI JOIN fit_vocabulary USING (feature, category)
GROUP BY ALL
