-- uses: entity_links entity_nodes
SELECT entity_type, count(*) AS edge_count, count(*) FILTER (degree IS NULL) AS dangling_edges,
       count(DISTINCT entity_key) FILTER (degree IS NULL) AS unknown_entities,
       count(*) FILTER (is_sentinel) AS sentinel_edges
FROM entity_links LEFT JOIN entity_nodes USING (entity_type, entity_key)
WHERE is_new
GROUP BY entity_type
