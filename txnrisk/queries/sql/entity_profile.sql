-- uses: entity_degrees
SELECT entity_type, count(*) AS entity_count, 100 * sum(if(is_sentinel, degree, 0)) / sum(degree) AS sentinel_pct,
       avg(degree) AS mean_degree, median(degree) AS median_degree, max(degree) AS max_degree
FROM entity_degrees
GROUP BY entity_type
