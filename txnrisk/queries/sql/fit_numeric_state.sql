-- uses: numeric_cells
SELECT feature, count(*) - count(value) AS missing_count, fill_value,
       if(min(filled) = max(filled), min(filled), avg(filled)) AS mean_value,
       if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale_value
FROM (
    SELECT feature, value, coalesce(median(value) OVER (PARTITION BY feature), 0) AS fill_value,
           coalesce(value, fill_value) AS filled
    FROM numeric_cells
    WHERE split = 'train'
)
GROUP BY feature, fill_value
