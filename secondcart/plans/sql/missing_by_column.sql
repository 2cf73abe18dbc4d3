-- Each feature's role and null count.
-- uses: feature_nulls
SELECT
    column_name,
    if(column_name = 'repeat_customer', 'label', if(is_text, 'text', 'numeric')) AS kind,
    count(*) FILTER (NOT is_null) AS non_null_count,
    count(*) FILTER (is_null) AS null_count,
    round_even(10000 * null_count / count(*), 0) / 100 AS null_percent
FROM feature_nulls
GROUP BY column_name, is_text
