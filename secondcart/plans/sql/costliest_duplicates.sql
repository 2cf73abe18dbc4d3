-- The ten dropped double entries with the highest payments.
-- uses: duplicate_feature_rows
SELECT order_id, kept_order_id, group_size, product_category_name, item_quantity, payment_value
FROM duplicate_feature_rows
WHERE is_surplus AND payment_value IS NOT NULL
ORDER BY payment_value DESC, order_id
LIMIT 10
