-- uses: entity_links
SELECT entity_type, entity_key,
       row_number() OVER (PARTITION BY entity_type ORDER BY bool_and(is_new), entity_key) - 1 AS node_index,
       count(*) FILTER (NOT is_new) AS old_degree, count(*) FILTER (is_new) AS added_degree
FROM entity_links
WHERE NOT is_new OR transaction_id NOT IN (SELECT transaction_id FROM txns)
GROUP BY entity_type, entity_key
