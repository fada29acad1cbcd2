-- The distinct new transactions with identity records; NaN and infinities are null.
SELECT COLUMNS('^(transaction_(id|dt)|is_fraud|product_cd|card[146]|._emaildomain|m\d)$'),
       COLUMNS('^(id_(0[78]|1[256]|2[1-9]|3[013-8])|device_.*)$'),
       list_filter([COLUMNS('^(transaction_amt|card[235]|addr\d|dist\d|[cdv]\d+|id_(0[1-69]|1[01347-9]|20|32))$')],
                   lambda number: isfinite(number))[1] AS '\0',
       has_identity IS NOT NULL AS has_identity
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM new_txns)
    LEFT JOIN (SELECT DISTINCT *, true AS has_identity FROM new_identities) USING (transaction_id)
)
