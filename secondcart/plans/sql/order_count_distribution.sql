-- People and customer-order rows per number of orders.
-- uses: customer_history
SELECT
    order_count,
    count(DISTINCT customer_unique_id) AS people,
    count(*) AS fact_rows,
    people / sum(people) OVER () AS people_share,
    fact_rows / sum(fact_rows) OVER () AS row_share
FROM customer_history
JOIN shop_customers USING (customer_unique_id)
LEFT JOIN shop_orders USING (customer_id)
GROUP BY order_count
