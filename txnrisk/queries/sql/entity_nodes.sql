-- uses: entity_degrees
SELECT entity_type, entity_key,
       row_number() OVER (PARTITION BY entity_type ORDER BY entity_key) - 1 AS node_index, degree
FROM entity_degrees
