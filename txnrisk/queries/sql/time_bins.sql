-- Edges are kept in tenths of a second, where they are whole numbers.
WITH ordered AS (
    SELECT list(transaction_dt ORDER BY transaction_dt) AS times, count(*) - 1 AS last FROM txns
), edges AS (
    SELECT list_distinct(list_transform(range(11), lambda k:
        times[k * last // 10 + 1] * (10 - k * last % 10) + coalesce(times[k * last // 10 + 2], 0) * (k * last % 10)
    )) AS tenths
    FROM ordered
)
SELECT transaction_id,
       (transaction_dt - min(transaction_dt) OVER ()) / 86400 AS elapsed_days,
       greatest(len(list_filter(tenths, lambda edge: edge < 10 * transaction_dt)) - 1, 0)::INTEGER AS time_bin
FROM (SELECT transaction_id, transaction_dt, (SELECT tenths FROM edges) AS tenths FROM txns)
