WITH offsets AS (
    SELECT transaction_dt - min(transaction_dt) OVER () AS since,
           max(transaction_dt) OVER () - min(transaction_dt) OVER () AS span
    FROM txns
), counts AS (
    SELECT if(span = 0, 0, least(100 * since // span, 99)) AS bucket, count(*) AS found FROM offsets GROUP BY ALL
)
SELECT bucket::INTEGER AS bucket, bucket * span / 8640000 AS start_day, (bucket + 1) * span / 8640000 AS end_day,
       coalesce(found, 0) AS row_count
FROM (SELECT unnest(range(100)) AS bucket, max(span) AS span FROM offsets)
LEFT JOIN counts USING (bucket)
