-- uses: joined_history
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::INTEGER AS place,
       category, count(*) AS row_count
FROM (
    SELECT COLUMNS('^(product_cd|card[46]|._emaildomain|m\d|id_(0[78]|1[2-6]|2[1-9]|3[013-8])|device_.*)$')::VARCHAR
    FROM joined_history
)
UNPIVOT (category FOR feature IN (COLUMNS(*)))
GROUP BY feature, category
QUALIFY place <= 10
