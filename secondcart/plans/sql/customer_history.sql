-- Per person: their number of orders and their two earliest purchases.
WITH people AS (
    SELECT
        customer_unique_id,
        count(order_id) AS order_count,
        list(order_purchase_timestamp ORDER BY order_purchase_timestamp NULLS LAST) AS purchases
    FROM shop_customers
    LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
)
SELECT
    customer_unique_id,
    order_count,
    purchases[1] AS first_purchase,
    purchases[2] AS second_purchase,
    floor((epoch_us(purchases[2]) - epoch_us(purchases[1])) / 864e8)::BIGINT AS days_to_second
FROM people
