-- The written parts of every historical and new transaction's keys.
-- uses: joined_history joined_feed
SELECT transaction_id, transaction_dt, is_fraud, transaction_amt, has_identity, is_new,
       list_transform([card1::VARCHAR, addr1::VARCHAR, card2::VARCHAR, card5::VARCHAR, card6],
                      lambda part: coalesce(part, 'nan')) AS card,
       coalesce(trunc(d1 - transaction_dt / 86400)::BIGINT, -9999) AS anchor,
       list_transform([id_30, id_31, id_32::VARCHAR, id_33, device_type, device_info],
                      lambda part: coalesce(part, 'nan')) AS device,
       list_transform([id_17, id_19, id_20], lambda part: coalesce(part::VARCHAR, 'nan')) AS network,
       list_transform([addr1, addr2], lambda part: coalesce(part::VARCHAR, 'nan')) AS locality
FROM (SELECT *, false AS is_new FROM joined_history UNION ALL SELECT *, true FROM joined_feed)
