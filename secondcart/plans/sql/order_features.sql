-- The 27 features of every order with a known customer.
-- uses: order_facts, order_distances, order_time_features
SELECT
    order_id, customer_city, customer_state, seller_city, seller_state,
    customer_lat, customer_lng, seller_lat, seller_lng, customer_seller_dist, review_score,
    purchase_to_est_delivery, est_delivery_to_actual, purchase_to_actual,
    payment_sequential, payment_installments, payment_value, payment_type,
    total_price, total_freight_value, product_category_name, item_quantity,
    year, month, day, day_of_week, is_weekend, order_status
FROM order_facts
JOIN order_distances USING (order_id)
JOIN order_time_features USING (order_id)
