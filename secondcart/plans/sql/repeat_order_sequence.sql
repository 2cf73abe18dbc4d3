-- The orders of people with several, numbered by purchase time.
SELECT
    order_id,
    customer_unique_id,
    order_purchase_timestamp,
    row_number() OVER (person ORDER BY order_purchase_timestamp NULLS LAST, order_id)
        AS order_number,
    count(*) OVER person AS order_count
FROM shop_orders
JOIN shop_customers USING (customer_id)
WINDOW person AS (PARTITION BY customer_unique_id)
QUALIFY order_count > 1
