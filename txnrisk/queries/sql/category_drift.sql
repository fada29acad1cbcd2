-- uses: category_cells time_bins
WITH counts AS (
    SELECT feature, category, time_bin, count(*) AS found
    FROM category_cells JOIN time_bins USING (transaction_id)
    WHERE split <> 'new' AND category IS NOT NULL
      AND feature IN ('product_cd', 'id_13', 'id_14', 'm1', 'm4', 'id_15', 'id_34')
    GROUP BY ALL
), kept AS (
    SELECT feature, category FROM counts
    GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY sum(found) DESC, category) <= 10
)
SELECT feature, category, time_bin, coalesce(found, 0) AS row_count, coalesce(found, 0) / bin_rows AS share
FROM kept
JOIN (SELECT feature, time_bin, sum(found) AS bin_rows FROM counts GROUP BY ALL) USING (feature)
LEFT JOIN counts USING (feature, category, time_bin)
