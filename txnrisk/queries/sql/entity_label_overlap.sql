-- uses: entity_degrees
SELECT entity_type, count(*) FILTER (fraud_rows > 0) AS fraud_entities,
       count(*) FILTER (clear_rows > 0) AS clear_entities,
       count(*) FILTER (fraud_rows > 0 AND clear_rows > 0) AS mixed_entities
FROM entity_degrees
GROUP BY entity_type
