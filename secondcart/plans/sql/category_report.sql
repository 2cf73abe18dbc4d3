-- Share and mean review score per category and label.
-- uses: feature_table
SELECT
    product_category_name,
    repeat_customer,
    count(*) AS row_count,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY product_category_name), 0) / 100
        AS "percent",
    round_even(favg(review_score * 100), 0) / 100 AS mean_review_score
FROM feature_table
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name, repeat_customer
