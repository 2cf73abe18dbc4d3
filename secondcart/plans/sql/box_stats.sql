-- Quartiles, whiskers and outlier counts per numeric feature.
-- uses: numeric_feature_cells
WITH quartiles AS (
    SELECT
        feature,
        quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence,
        q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM numeric_feature_cells
    GROUP BY feature
)
SELECT
    feature,
    count(x) AS value_count,
    min(x) AS min_value,
    min(x) FILTER (x BETWEEN low_fence AND high_fence) AS low_whisker,
    q1, median, q3,
    max(x) FILTER (x BETWEEN low_fence AND high_fence) AS high_whisker,
    max(x) AS max_value,
    count(*) FILTER (x < low_fence) AS low_outliers,
    count(*) FILTER (x > high_fence) AS high_outliers
FROM numeric_feature_cells
JOIN quartiles USING (feature)
GROUP BY ALL
