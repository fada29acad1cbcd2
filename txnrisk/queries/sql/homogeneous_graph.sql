-- uses: entity_links
SELECT unnest([own_id, entity_id]) AS src, unnest([entity_id, own_id]) AS dst,
       unnest([0, type_no]) AS src_type, unnest([type_no, 0]) AS dst_type,
       unnest([2 * type_no - 2, 2 * type_no - 1]) AS edge_type
FROM (
    SELECT list_position(['card_id', 'device_profile_id', 'network_profile_id', 'locality_id'], entity_type) AS type_no,
           dense_rank() OVER (ORDER BY transaction_id) - 1 AS own_id,
           (SELECT count(*) FROM txns) + dense_rank() OVER (ORDER BY type_no, entity_key) - 1 AS entity_id
    FROM entity_links
    WHERE NOT is_new
)
