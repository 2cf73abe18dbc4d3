-- The text features with 'missing' for null.
-- uses: feature_table
WITH texts AS (
    SELECT
        order_id, customer_city, customer_state, seller_city, seller_state, payment_type,
        product_category_name, order_status
    FROM feature_table
)
SELECT
    coalesce(COLUMNS(*), 'missing'),
    (8 - list_count([*COLUMNS(*)]))::INT AS imputed_cells
FROM texts
