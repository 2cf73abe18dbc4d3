-- Item rows with category, seller address and the size of their order.
-- uses: translated_products, category_ranking
WITH items AS (
    SELECT * REPLACE (
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(freight_value), freight_value, NULL) AS freight_value
    )
    FROM order_items
)
SELECT
    line_no, order_id, product_id, seller_id, price, freight_value,
    kept_name AS product_category_name,
    seller_zip_code_prefix, seller_city, seller_state,
    count(order_item_id) OVER basket AS item_quantity,
    max(price) OVER basket AS highest_price,
    coalesce(price = max(price) OVER basket, false) AS is_top
FROM items
LEFT JOIN translated_products USING (product_id)
LEFT JOIN category_ranking USING (product_category_name)
LEFT JOIN sellers USING (seller_id)
WINDOW basket AS (PARTITION BY order_id)
