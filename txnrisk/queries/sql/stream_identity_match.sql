-- uses: keyed_rows
SELECT transaction_id, has_identity, card_id, device_profile_id, network_profile_id, locality_id
FROM keyed_rows
WHERE is_new
