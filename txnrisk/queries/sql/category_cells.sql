-- One row per historical or new transaction and categorical feature; category is null where the value is.
-- uses: joined_history joined_feed time_split
SELECT transaction_id, transaction_dt, split,
       unnest(range(23)) AS feature_no,
       unnest(['id_13', 'id_14', 'm1', 'm2', 'm3', 'm5', 'm6', 'm7', 'm8', 'm9', 'id_12', 'id_16', 'id_27', 'id_28',
               'id_29', 'id_35', 'id_36', 'id_37', 'id_38', 'product_cd', 'm4', 'id_15', 'id_34']) AS feature,
       unnest([id_13::VARCHAR, id_14::VARCHAR, m1, m2, m3, m5, m6, m7, m8, m9, id_12, id_16, id_27, id_28, id_29, id_35,
               id_36, id_37, id_38, product_cd, m4, id_15, id_34]) AS category
FROM (
    SELECT joined_history.*, split FROM joined_history JOIN time_split USING (transaction_id)
    UNION ALL
    SELECT *, 'new' FROM joined_feed
)
