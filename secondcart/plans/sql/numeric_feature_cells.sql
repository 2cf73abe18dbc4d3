-- One row per feature table row and numeric feature, nulls included.
-- uses: feature_table
WITH numbers AS (
    SELECT
        make_date(year, month, 1) AS month_start,
        COLUMNS(* EXCLUDE (
            order_id, customer_city, customer_state, seller_city, seller_state, payment_type,
            product_category_name, order_status, repeat_customer
        ))::DOUBLE,
        order_id,
        repeat_customer
    FROM feature_table
)
SELECT *
FROM numbers
UNPIVOT INCLUDE NULLS (
    x FOR feature IN (COLUMNS(* EXCLUDE (month_start, order_id, repeat_customer)))
)
