-- Features of the first orders that have no label.
-- uses: order_features, customer_history, labelled_first_orders
SELECT order_id, customer_unique_id, order_features.* EXCLUDE (order_id)
FROM customer_history
JOIN shop_customers USING (customer_unique_id)
JOIN shop_orders USING (customer_id)
JOIN order_features USING (order_id)
WHERE order_purchase_timestamp = first_purchase
    AND order_id NOT IN (SELECT order_id FROM labelled_first_orders)
