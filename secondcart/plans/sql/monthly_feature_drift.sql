-- Each numeric feature's null share and mean, per month and overall.
-- uses: numeric_feature_cells
WITH overall AS (
    SELECT
        feature,
        avg((x IS NULL)::INT) AS overall_null_share,
        avg(x) AS overall_mean,
        stddev_pop(x) AS overall_stddev
    FROM numeric_feature_cells
    GROUP BY feature
)
SELECT
    month_start,
    feature,
    count(*) AS row_count,
    avg((x IS NULL)::INT) AS null_share,
    avg(x) AS mean_value,
    overall_null_share, overall_mean, overall_stddev
FROM numeric_feature_cells
JOIN overall USING (feature)
GROUP BY ALL
