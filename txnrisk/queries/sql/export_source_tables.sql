-- uses: joined_history time_split table_info
WITH counts AS (
    SELECT split, column_name, count(*) AS row_count, count(nullif(value, '')) AS filled_count
    FROM (SELECT transaction_id AS id, COLUMNS(* EXCLUDE (has_identity))::VARCHAR FROM joined_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    JOIN time_split ON id = transaction_id
    GROUP BY ALL
), layout AS (
    SELECT 'transaction' AS file_kind, column_name, column_no FROM table_info WHERE column_no < 394
    UNION ALL
    SELECT 'identity', column_name, greatest(column_no - 393, 0) FROM table_info WHERE column_no NOT BETWEEN 1 AND 393
)
SELECT split, file_kind, column_name, column_no, row_count, filled_count FROM counts JOIN layout USING (column_name)
