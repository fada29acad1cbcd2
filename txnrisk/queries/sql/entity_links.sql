-- One row per historical or new transaction and entity type.
-- uses: keyed_rows
SELECT *, entity_key IN ('missing_device', 'missing_network', 'missing_locality') AS is_sentinel
FROM keyed_rows
UNPIVOT (entity_key FOR entity_type IN (card_id, device_profile_id, network_profile_id, locality_id))
