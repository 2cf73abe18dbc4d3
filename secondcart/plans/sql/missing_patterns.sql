-- Each set of features that is null together.
-- uses: feature_nulls
WITH patterns AS (
    SELECT
        coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (is_null), '') AS pattern,
        count_if(is_null)::INT AS null_features
    FROM feature_nulls
    GROUP BY order_id
)
SELECT pattern, null_features, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM patterns
GROUP BY pattern, null_features
