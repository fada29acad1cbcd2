-- uses: watched_cells
SELECT feature, time_bin, count(value) AS value_count, count(*) - count(value) AS missing_count,
       avg(value) AS mean_value, median(value) AS median_value
FROM watched_cells
GROUP BY feature, time_bin
