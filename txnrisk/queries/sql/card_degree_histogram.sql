-- Degrees and edges are doubled, so that edges half a transaction apart are whole numbers.
-- uses: entity_degrees
WITH cards AS (
    SELECT unnest(['all', 'fraud']) AS scope, unnest([50, 30]) AS buckets, 2 * unnest([degree, fraud_rows]) AS size
    FROM entity_degrees
    WHERE entity_type = 'card_id'
), ranges AS (
    SELECT scope, buckets, min(size) - (min(size) = max(size))::INTEGER AS low,
           max(size) + (min(size) = max(size))::INTEGER AS high
    FROM cards WHERE size > 0 GROUP BY ALL
), counts AS (
    SELECT scope, least(buckets * (size - low) // (high - low), buckets - 1) AS bucket, count(*) AS found
    FROM cards JOIN ranges USING (scope, buckets) WHERE size > 0 GROUP BY ALL
)
SELECT scope, bucket::INTEGER AS bucket, (low + bucket * (high - low) / buckets) / 2 AS low_edge,
       (low + (bucket + 1) * (high - low) / buckets) / 2 AS high_edge, coalesce(found, 0) AS card_count
FROM (SELECT *, unnest(range(buckets)) AS bucket FROM ranges)
LEFT JOIN counts USING (scope, bucket)
