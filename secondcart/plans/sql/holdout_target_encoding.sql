-- Recent buyers' text features as the smoothed mean label of all rows with the same text.
-- uses: feature_table, text_feature_cells, recent_buyer_features
WITH known AS (
    SELECT feature, category, count(*) AS n, sum(repeat_customer) AS positives
    FROM text_feature_cells
    GROUP BY ALL
    HAVING n > 1
),
asked AS (
    SELECT order_id, feature, coalesce(given, 'missing') AS category
    FROM recent_buyer_features
    UNPIVOT INCLUDE NULLS (given FOR feature IN (
        customer_city, customer_state, seller_city, seller_state, payment_type,
        product_category_name, order_status
    ))
),
codes AS (
    SELECT
        order_id,
        feature,
        (coalesce(positives, 0) + (SELECT avg(repeat_customer) FROM feature_table))
            / (coalesce(n, 0) + 1) AS code
    FROM asked
    LEFT JOIN known USING (feature, category)
)
PIVOT codes
ON feature IN (
    'customer_city', 'customer_state', 'seller_city', 'seller_state', 'payment_type',
    'product_category_name', 'order_status'
)
USING first(code)
