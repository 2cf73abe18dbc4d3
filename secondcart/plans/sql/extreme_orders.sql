-- The row with the highest payment, and the one with the highest freight.
-- uses: feature_table, numeric_feature_cells
SELECT
    feature AS measure, order_id, product_category_name, item_quantity,
    payment_value, total_price, total_freight_value
FROM numeric_feature_cells
JOIN feature_table USING (order_id)
WHERE feature IN ('payment_value', 'total_freight_value') AND x IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY x DESC, order_id) = 1
