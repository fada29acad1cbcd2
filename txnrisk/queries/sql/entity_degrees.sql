-- The history's entities with their transaction counts.
-- uses: entity_links
SELECT entity_type, entity_key, is_sentinel, count(*) AS degree,
       count(*) FILTER (is_fraud = 1) AS fraud_rows, count(*) FILTER (is_fraud = 0) AS clear_rows
FROM entity_links
WHERE NOT is_new
GROUP BY ALL
