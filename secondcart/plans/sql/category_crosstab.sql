-- Rows per category and label, ranked by their total.
-- uses: feature_table
SELECT
    product_category_name,
    count(*) FILTER (repeat_customer = 0) AS one_time_orders,
    count(*) FILTER (repeat_customer = 1) AS repeat_orders,
    count(*) AS total_orders,
    (row_number() OVER (ORDER BY count(*) DESC, product_category_name))::INT AS popularity_rank
FROM feature_table
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
