WITH inputs (table_name, parent) AS (
    VALUES ('txns', NULL), ('txn_identities', 'txns'), ('eval_scores', 'txns'),
           ('new_txns', NULL), ('new_identities', 'new_txns'), ('review_scores', 'new_txns')
), keys AS (
    SELECT table_name, transaction_id, model_name, count(*) AS copies
    FROM (
        SELECT 'txns' AS table_name, transaction_id, '' AS model_name FROM txns
        UNION ALL SELECT 'txn_identities', transaction_id, '' FROM txn_identities
        UNION ALL SELECT 'new_txns', transaction_id, '' FROM new_txns
        UNION ALL SELECT 'new_identities', transaction_id, '' FROM new_identities
        UNION ALL SELECT 'eval_scores', transaction_id, model_name FROM eval_scores
        UNION ALL SELECT 'review_scores', transaction_id, model_name FROM review_scores
    )
    GROUP BY ALL
)
SELECT table_name,
       (SELECT coalesce(sum(copies), 0)::BIGINT FROM keys WHERE table_name = inputs.table_name) AS row_count,
       (SELECT count(*) FROM keys WHERE table_name = inputs.table_name) AS key_count,
       (SELECT count(*) FROM keys WHERE table_name = inputs.table_name AND copies > 1) AS repeated_keys,
       if(parent IS NULL, NULL, (
           SELECT count(*) FROM keys WHERE table_name = inputs.table_name
           AND transaction_id NOT IN (SELECT transaction_id FROM keys WHERE table_name = parent)
       )) AS orphan_keys,
       if(parent IS NULL, NULL, (
           SELECT count(*) FROM keys WHERE table_name = parent
           AND transaction_id NOT IN (SELECT transaction_id FROM keys WHERE table_name = inputs.table_name)
       )) AS uncovered_txns
FROM inputs
