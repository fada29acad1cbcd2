-- uses: numeric_cells
WITH fitted AS (
    SELECT feature,
           unnest(['median', 'mean', 'most_frequent', 'constant']) AS strategy,
           unnest([median(value), avg(value), first(value ORDER BY copies DESC, value), 0]) AS found
    FROM (SELECT *, count(value) OVER (PARTITION BY feature, value) AS copies FROM numeric_cells WHERE split = 'train')
    GROUP BY feature
)
SELECT feature, strategy, coalesce(found, 0) AS fill_value, count(*) - count(value) AS filled_cells,
       avg(coalesce(value, found, 0)) AS mean_after
FROM numeric_cells JOIN fitted USING (feature)
GROUP BY feature, strategy, found
