-- Rows with a null feature, and the names of those features.
-- uses: feature_table, feature_nulls
WITH gaps AS (
    SELECT
        order_id,
        string_agg(column_name, ',' ORDER BY position) FILTER (NOT is_text) AS numeric_names,
        string_agg(column_name, ',' ORDER BY position) FILTER (is_text) AS text_names
    FROM feature_nulls
    WHERE is_null
    GROUP BY order_id
)
SELECT
    feature_table.*,
    coalesce(numeric_names, '') AS null_numeric,
    coalesce(text_names, '') AS null_text
FROM feature_table
JOIN gaps USING (order_id)
