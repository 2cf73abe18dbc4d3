-- For each link between two sources: the rows whose key is null, matched or unmatched.
WITH links (from_table, to_table, kind) AS (
    VALUES
        ('shop_orders', 'shop_customers', 'customer'),
        ('shop_customers', 'shop_orders', 'customer'),
        ('shop_orders', 'order_items', 'order'),
        ('order_items', 'shop_orders', 'order'),
        ('shop_orders', 'order_payments', 'order'),
        ('order_payments', 'shop_orders', 'order'),
        ('shop_orders', 'order_reviews', 'order'),
        ('order_reviews', 'shop_orders', 'order'),
        ('order_items', 'products', 'product'),
        ('order_items', 'sellers', 'seller'),
        ('products', 'category_translation', 'category'),
        ('shop_customers', 'geolocation', 'zip'),
        ('sellers', 'geolocation', 'zip')
),
keyed (source, kind, id) AS (
    SELECT 'shop_orders', 'customer', customer_id FROM shop_orders
    UNION ALL SELECT 'shop_customers', 'customer', customer_id FROM shop_customers
    UNION ALL SELECT 'shop_orders', 'order', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM order_reviews
    UNION ALL SELECT 'order_items', 'product', product_id FROM order_items
    UNION ALL SELECT 'products', 'product', product_id FROM products
    UNION ALL SELECT 'order_items', 'seller', seller_id FROM order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM sellers
    UNION ALL SELECT 'products', 'category', product_category_name FROM products
    UNION ALL
    SELECT 'category_translation', 'category', product_category_name FROM category_translation
    UNION ALL SELECT 'shop_customers', 'zip', customer_zip_code_prefix::VARCHAR FROM shop_customers
    UNION ALL SELECT 'sellers', 'zip', seller_zip_code_prefix::VARCHAR FROM sellers
    UNION ALL SELECT 'geolocation', 'zip', geolocation_zip_code_prefix::VARCHAR FROM geolocation
)
SELECT
    from_table,
    to_table,
    count(*) AS row_count,
    count(*) - count(a.id) AS null_key_rows,
    count(b.id) AS matched_rows,
    count(a.id) - count(b.id) AS unmatched_rows,
    count(DISTINCT a.id) FILTER (b.id IS NULL) AS unmatched_keys
FROM links
JOIN keyed a ON a.source = from_table AND a.kind = links.kind
LEFT JOIN (SELECT DISTINCT * FROM keyed) b
    ON b.source = to_table AND b.kind = a.kind AND b.id = a.id
GROUP BY from_table, to_table
