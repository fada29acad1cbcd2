-- uses: entity_links entity_nodes
SELECT unnest(['linked_to_', 'linked_from_']) || entity_type AS relation, transaction_id,
       unnest([own_index, node_index]) AS src_index, unnest([node_index, own_index]) AS dst_index
FROM (SELECT *, dense_rank() OVER (ORDER BY transaction_id) - 1 AS own_index FROM entity_links WHERE NOT is_new)
JOIN entity_nodes USING (entity_type, entity_key)
