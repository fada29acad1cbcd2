-- Every historical and new transaction with its standard keys.
-- uses: key_parts
SELECT * EXCLUDE (card, anchor, device, network, locality),
       array_to_string(card, '_') || '_' || anchor AS card_id,
       if(len(list_filter(device, lambda part: part = 'nan')) >= 3, 'missing_device',
          array_to_string(device, '_')) AS device_profile_id,
       if(len(list_filter(network, lambda part: part = 'nan')) >= 2, 'missing_network',
          array_to_string(network, '_')) AS network_profile_id,
       if(len(list_filter(locality, lambda part: part = 'nan')) >= 2, 'missing_locality',
          array_to_string(locality, '_')) AS locality_id
FROM key_parts
