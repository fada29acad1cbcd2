-- uses: joined_history
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value,
       quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.10) AS p10, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.50) AS p50, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.90) AS p90,
       quantile_cont(value, 0.99) AS p99,
       max(value) AS max_value
FROM (
    SELECT COLUMNS('^(transaction_.*|is_fraud|card[1235]|addr\d|dist\d|[cdv]\d+)$')::DOUBLE,
           COLUMNS('^id_(0[1-69]|1[01347-9]|20|32)$')::DOUBLE
    FROM joined_history
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
