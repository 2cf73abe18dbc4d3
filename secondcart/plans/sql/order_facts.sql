-- Customers with their orders and the three roll-ups.
-- uses: review_rollup, payment_rollup, order_item_rollup
SELECT
    customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    order_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
    order_estimated_delivery_date, review_score, payment_sequential, payment_installments,
    payment_value, payment_type, product_id, product_category_name, seller_id,
    seller_zip_code_prefix, seller_city, seller_state, item_quantity, total_price,
    total_freight_value
FROM shop_customers
LEFT JOIN shop_orders USING (customer_id)
LEFT JOIN review_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN order_item_rollup USING (order_id)
