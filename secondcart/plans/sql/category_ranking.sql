-- Categories by units sold; the first 20 keep their name.
-- uses: translated_products
SELECT
    product_category_name,
    count(*) AS item_rows,
    (row_number() OVER (ORDER BY count(*) DESC, product_category_name))::INT AS category_rank,
    if(category_rank <= 20, product_category_name, 'others') AS kept_name
FROM order_items
JOIN translated_products USING (product_id)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
