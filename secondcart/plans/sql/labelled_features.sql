-- Features and label of the labelled first orders, before equal rows are merged.
-- uses: order_features, labelled_first_orders
SELECT order_features.*, repeat_customer
FROM order_features
JOIN labelled_first_orders USING (order_id)
