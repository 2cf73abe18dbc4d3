-- Orders at a person's first purchase, if that lies before the cutoff.
-- uses: customer_history
SELECT
    order_id,
    customer_unique_id,
    first_purchase,
    days_to_second,
    cutoff,
    coalesce(days_to_second < 183, false)::INT AS repeat_customer
FROM (SELECT *, max(first_purchase) OVER () - INTERVAL 183 DAYS AS cutoff FROM customer_history)
JOIN shop_customers USING (customer_unique_id)
JOIN shop_orders USING (customer_id)
WHERE order_purchase_timestamp = first_purchase AND first_purchase < cutoff
