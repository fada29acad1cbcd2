-- uses: keyed_rows
SELECT transaction_id, transaction_dt, card_id, device_profile_id, network_profile_id, locality_id
FROM keyed_rows
WHERE NOT is_new
