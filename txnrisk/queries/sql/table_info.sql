-- uses: joined_history
WITH layout AS (
    SELECT column_name, lower(replace(column_type, 'VARCHAR', 'string')).replace('integer', 'int') AS data_type,
           row_number() OVER () - 1 AS column_no
    FROM (DESCRIBE SELECT * FROM txns LEFT JOIN txn_identities USING (transaction_id))
), counts AS (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM joined_history)
    UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, column_no::INTEGER AS column_no, data_type, (SELECT count(*) FROM txns) AS row_count, non_null_count
FROM layout JOIN counts USING (column_name)
