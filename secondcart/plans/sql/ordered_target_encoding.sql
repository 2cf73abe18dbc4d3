-- Each text feature as the smoothed mean label of the earlier rows with the same text.
-- uses: text_feature_cells
WITH codes AS (
    SELECT
        order_id,
        repeat_customer,
        feature,
        (coalesce(sum(repeat_customer) OVER earlier, 0) + avg(repeat_customer) OVER ())
            / (count(*) OVER earlier + 1) AS code
    FROM text_feature_cells
    WINDOW earlier AS (
        PARTITION BY feature, category ORDER BY order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (repeat_customer), repeat_customer
FROM (
    PIVOT codes
    ON feature IN (
        'customer_city', 'customer_state', 'seller_city', 'seller_state', 'payment_type',
        'product_category_name', 'order_status'
    )
    USING first(code)
)
