-- uses: joined_history table_info
SELECT column_name, data_type, 100 * (count(*) - count(value)) / count(*) AS missing_pct,
       count(DISTINCT value) AS distinct_count
FROM (
    SELECT COLUMNS('^(card[1256]|addr[12]|d1|transaction_dt|id_(17|19|20|3[0-3])|device_.*)$')::VARCHAR
    FROM joined_history
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
JOIN table_info USING (column_name)
GROUP BY column_name, data_type
