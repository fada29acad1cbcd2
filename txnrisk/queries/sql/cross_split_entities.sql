-- uses: entity_links time_split
SELECT entity_type, split, count(key) AS keyed_rows, count(DISTINCT key) AS entity_count,
       count(DISTINCT key) FILTER (shared) AS shared_entities, count(key) FILTER (shared) AS shared_rows,
       count(key) FILTER (exposed) AS exposed_rows, count(key) FILTER (exposed AND is_fraud = 1) AS exposed_fraud_rows
FROM (
    SELECT entity_type, split, is_fraud, if(is_sentinel, NULL, entity_key) AS key,
           bool_or(split = 'train') OVER entity AS shared,
           bool_or(split = 'train' AND is_fraud = 1) OVER entity AS exposed
    FROM entity_links JOIN time_split USING (transaction_id, is_fraud)
    WHERE NOT is_new
    WINDOW entity AS (PARTITION BY entity_type, entity_key)
)
WHERE split <> 'train'
GROUP BY entity_type, split
