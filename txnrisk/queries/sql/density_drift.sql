-- uses: watched_cells
WITH groups AS (
    SELECT feature, time_bin, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(value), -0.2) AS h,
           sum(count(value)) OVER (PARTITION BY feature) AS feature_values
    FROM watched_cells
    GROUP BY feature, time_bin
), points AS (
    SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point_no FROM groups WHERE low < high)
), curves AS (
    SELECT feature, time_bin, point_no, x,
           sum(exp(-pow((x - value) / h, 2) / 2)) / (feature_values * h * sqrt(2 * pi())) AS height
    FROM points JOIN watched_cells USING (feature, time_bin)
    GROUP BY feature, time_bin, point_no, x, h, feature_values
)
SELECT feature, time_bin, point_no::INTEGER AS point_no, x, if(height < 1e-12, 0, height) AS density FROM curves
