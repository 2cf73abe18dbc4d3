-- Each numeric feature less its median, over its interquartile range.
-- uses: numeric_feature_cells, box_stats
PIVOT (
    SELECT order_id, feature, (x - median) / if(q3 = q1, 1, q3 - q1) AS scaled
    FROM numeric_feature_cells
    JOIN box_stats USING (feature)
)
ON feature IN (
    'customer_lat', 'customer_lng', 'seller_lat', 'seller_lng', 'customer_seller_dist',
    'review_score', 'purchase_to_est_delivery', 'est_delivery_to_actual', 'purchase_to_actual',
    'payment_sequential', 'payment_installments', 'payment_value', 'total_price',
    'total_freight_value', 'item_quantity', 'year', 'month', 'day', 'day_of_week', 'is_weekend'
)
USING first(scaled)
